"""Per-key arrival numbering that stays parallel when one key is huge.

Count windows need every reading's place in its sensor's series.  The
obvious ``row_number()`` over ``Window.partitionBy(sensor)`` sorts a whole
sensor inside one task, so a sensor holding a third of the data would run
on one core.  Instead the order column is cut into fixed-width buckets:

1. rows are hash-partitioned once on (key, bucket) – each group holds at most
   ``bucket_width`` distinct order values, whatever the key's size;
2. rows per (key, bucket) are counted, in a scan of the identifying columns
   only;
3. a running sum over that small count table gives each bucket's offset, and
   its total the length of the key's series;
4. ``pos = offset + row_number()`` within (key, bucket).

The offset table has one row per (key, bucket).  It is joined by equi-join;
adaptive execution turns that join into a broadcast only when the measured
size of the table is under the broadcast threshold, and keeps the shuffle
join otherwise, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
#: Rows that one task numbers, about. Sorting them takes some hundred megabytes.
ROWS_PER_PARTITION = 1 << 20

_BUCKET = "_order_bucket"
_OFFSET = "_bucket_offset"
_COUNT = "_bucket_rows"
_COPY = "_copy"


def partitions_for(table: DataFrame) -> int | None:
    """How many partitions to number ``table`` in, or None if it is small enough to leave that to Spark.

    Readings compress so well that partitions of the usual size in bytes take gigabytes once they are sorted.
    ``table`` is counted, so it should be a stored one, where that reads no data.
    """
    spark = table.sparkSession
    needed = -(-table.count() // ROWS_PER_PARTITION)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def number_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    bucket_col: str | Column | None = None,
    dedupe: Sequence[str] | None = None,
    pos_col: str = "pos",
    total_col: str | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: 0-based place of each row in its key's series.

    ``order`` must be unique within a key (ties are broken arbitrarily
    otherwise).  The bucket is ``floor(bucket_col / bucket_width)``, where
    ``bucket_col`` defaults to the first order column and must be numeric and
    non-decreasing along ``order``.  ``dedupe`` names columns that identify a
    row: rows equal in them count once.  They must include everything the
    bucket is derived from, so that copies meet in one partition.
    ``total_col`` adds the number of rows in the key's series.
    ``num_partitions`` is for large tables: see :func:`partitions_for`.
    """
    if bucket_width < 1:
        raise ValueError("bucket_width must be at least 1")
    keys = list(keys)
    order_cols = _as_cols(order)
    bucket_src = order_cols[0] if bucket_col is None else _as_cols([bucket_col])[0]
    base = df.withColumn(_BUCKET, _bucket(bucket_src, bucket_width))
    part_keys = keys + [_BUCKET]
    dealt = [num_partitions, *part_keys] if num_partitions else part_keys
    # Rows with a null key or order take no place.
    present = F.lit(True)
    for c in part_keys:
        present = present & F.col(c).isNotNull()
    base = base.where(present)
    # Counts per (key, bucket) come straight from the input with map-side
    # partial aggregation; with de-duplication only the identifying columns
    # are shuffled for it.
    if dedupe is not None:
        ident = list(dict.fromkeys(part_keys + list(dedupe)))
        counts = _without_copies(base.select(*ident).repartition(*dealt), ident)
        counts = counts.groupBy(*part_keys).agg(F.count(F.lit(1)).alias(_COUNT))
    else:
        counts = base.groupBy(*part_keys).agg(F.count(F.lit(1)).alias(_COUNT))
    rows = base.repartition(*dealt)
    if dedupe is not None:
        rows = _without_copies(rows, ident)
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum(_COUNT).over(Window.partitionBy(*keys)).alias(total_col)] if total_col else []
    offsets = counts.select(
        *part_keys, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).cast("bigint").alias(_OFFSET), *totals
    )
    within = Window.partitionBy(*part_keys).orderBy(*order_cols)
    numbered = rows.join(offsets, on=part_keys, how="inner")
    return numbered.withColumn(
        pos_col, (F.col(_OFFSET) + F.row_number().over(within) - F.lit(1)).cast("bigint")
    ).drop(_BUCKET, _OFFSET)


def _without_copies(rows: DataFrame, ident: Sequence[str]) -> DataFrame:
    """One of the rows that are equal in ``ident``.

    Almost every row is the only one of its kind, so hashing would hold a whole partition in memory, and
    twice.  Sorting takes a fraction of that, and the numbering by the same columns needs no second sort.
    """
    copy = F.row_number().over(Window.partitionBy(*ident).orderBy(ident[0]))
    return rows.withColumn(_COPY, copy).where(F.col(_COPY) == 1).drop(_COPY)


def _bucket(col: Column, width: int) -> Column:
    """``floor(col / width)`` in exact integer arithmetic (a shift for powers of two)."""
    c = col.cast("bigint")
    if width & (width - 1) == 0:
        return F.shiftright(c, width.bit_length() - 1)
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("bigint")


def assign_windows(df: DataFrame, window: int, pos_col: str = "pos", window_col: str = "window_id") -> DataFrame:
    """``window_id = pos div window``: consecutive, non-overlapping count windows."""
    check_window(window)
    return df.withColumn(window_col, F.floor(F.col(pos_col) / F.lit(window)).cast("bigint"))


def check_window(window: int) -> int:
    """Window sizes are whole numbers of at least one reading."""
    if isinstance(window, bool) or not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be a whole number of at least 1, got {window!r}")
    return window
