"""CSV records that run over several lines, because a quoted cell holds line breaks.

A record ends at the first line break that follows an even number of double quotes since its start. As each
record ends that way, the quotes since the start of the file tell as much, and these are summed in pieces: per
block of lines first, then over the blocks. So no file is read through in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines whose quotes are summed in one piece, as a power of two.
BLOCK_BITS = 12

# A cell with an open quote, up to the end: plain text and closed quotes after its comma, then the quote.
_OPEN_CELL = r'(?:^|,)(?:[^,"]++|"[^"]*+")*+"[^"]*+\z'


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Records of ``lines`` in the same layout: ``line_no`` numbers a file's records, ``line`` is a record's text.

    Every further step over lines takes the result as it takes lines. A cell still open at the end of its file
    is dropped, with all lines that it swallowed; the record's other cells stay. A record is one value and has
    to fit into memory.
    """
    total_before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    rows = lines.select(
        "file_name", "line_no", "line", F.shiftright("line_no", BLOCK_BITS).alias("_block"),
        (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).cast("bigint").alias("_quotes"),
    ).repartition("file_name", "_block")
    within = Window.partitionBy("file_name", "_block").orderBy("line_no")
    rows = rows.withColumn("_seen", F.sum("_quotes").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    # How many records end in a block depends on whether a cell is open where it starts: count both cases.
    even = F.col("_seen") % 2 == 0
    blocks = rows.groupBy("file_name", "_block").agg(
        F.sum("_quotes").alias("_quotes"), F.count_if(even).alias("_if_closed"), F.count_if(~even).alias("_if_open")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name", "_block", "_if_closed", "_if_open", total_before("_quotes").alias("_quotes_before"),
        F.sum("_quotes").over(Window.partitionBy("file_name")).alias("_quotes_in_file"),
    )
    ends = F.when(F.col("_quotes_before") % 2 == 0, F.col("_if_closed")).otherwise(F.col("_if_open"))
    blocks = blocks.withColumn("_ends", ends).withColumn("_records_before", total_before("_ends"))
    placed = rows.join(blocks.drop("_quotes", "_if_closed", "_if_open", "_ends"), ["file_name", "_block"])
    placed = placed.withColumn("_seen", F.col("_seen") + F.col("_quotes_before"))
    ended = F.count_if(F.col("_seen") % 2 == 0).over(within.rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("_record", F.col("_records_before") + ended)
    # After the last quote of a file with an odd number of them, all lines belong to the open cell.
    swallowed = (F.col("_quotes_in_file") % 2 == 1) & (F.col("_seen") - F.col("_quotes") == F.col("_quotes_in_file"))
    records = placed.where(~swallowed).groupBy("file_name", "_record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"), F.max("_seen").alias("_seen")
    )
    text = F.array_join("_lines.line", "\n")
    text = F.when(F.col("_seen") % 2 == 0, text).otherwise(F.regexp_replace(text, _OPEN_CELL, ""))
    return records.select("file_name", F.col("_record").cast("int").alias("line_no"), text.alias("line"))
