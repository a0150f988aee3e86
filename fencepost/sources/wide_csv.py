"""Wide CSV exports from data loggers, as a table of raw lines.

An export file is a header (a time column name, then one name per sensor
column) followed by one line per sample: a timestamp, then one cell per
sensor.  The sensor is the cell's 1-based position after the timestamp;
header names play no part in readings.

All parsing works on a *lines* frame ``(file_name, line_no, line)`` – one row
per physical line, blank ones included, ``line_no`` 0 being the header.
:func:`read_export_lines` builds that frame from files with the text
source, keeping each file's line order across splits; tables that already
hold lines are used as they are.  Every step is a narrow projection or
filter, so ingest is a single stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.csvfields import split_fields, strip_cr
from fencepost.functions.numbers import parse_java_double
from fencepost.functions.timestamps import parse_export_timestamp
from fencepost.operators.sequence import number_series


# A line yields up to one reading per sensor column, so files are numbered
# in buckets of this many lines.
LINES_PER_BUCKET = 1 << 12


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every export file under ``path`` as ``(file_name, line_no, line)``.

    Folders are read with all that is in them, and files are named by their place
    below ``path``.  Lines end at line feeds only.
    The text source splits large files; line order is recovered by
    :func:`number_export_lines`.  Blank lines are kept.  A file that cannot
    be read fails the job.
    """
    raw = spark.read.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").load(path).select(
        F.substring_index("_metadata.file_path", f"{path.rstrip('/')}/", -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    )
    return number_export_lines(raw)


def number_export_lines(raw: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from text-source rows ``(file_name, _start, line)``.

    ``raw`` must come straight from a file scan: the row's id inside its
    split is taken here and grows with line order within a partition.  Line
    order is the split's start offset, then that id, numbered per file with
    the same skew-safe two-phase numbering as readings (one bucket per
    split), so a huge file is never numbered in one task.
    """
    raw = raw.withColumn("_row", F.monotonically_increasing_id())
    numbered = number_series(
        raw, ["file_name"], ["_start", "_row"], bucket_col="_start", pos_col="_pos", bucket_width=1
    )
    return numbered.select("file_name", F.col("_pos").cast("int").alias("line_no"), "line")


def split_lines(lines: DataFrame, include_header: bool = False) -> DataFrame:
    """Data lines (line_no > 0) with their CSV fields, one trailing CR removed."""
    out = lines if include_header else lines.where(F.col("line_no") > 0)
    text = strip_cr(F.col("line"))
    return out.select("file_name", "line_no", text.alias("text"), split_fields(text).alias("fields"))


def scan_wide_csv(lines: DataFrame) -> DataFrame:
    """Every data line by position: ``n_fields``, ``ts_text`` and the ``cells`` after it."""
    s = split_lines(lines)
    return s.select(
        "file_name", "line_no",
        F.size("fields").alias("n_fields"),
        F.col("fields")[0].alias("ts_text"),
        F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0))).alias("cells"),
    )


def drop_short_rows(lines: DataFrame) -> DataFrame:
    """Data lines with a timestamp and at least one further field."""
    s = split_lines(lines)
    return s.where(F.size("fields") >= 2).select("file_name", "line_no", F.col("text").alias("line"))


def parse_lines(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """Every line, headers included, with its fields, ``ts_text`` (field 0) and ``ts`` parsed in ``mode``.

    A job that needs readings and rejects stores this frame and passes it on in place of the lines, so that
    no line is parsed twice.
    """
    s = split_lines(lines, include_header=True)
    ts_text = F.col("fields")[0]
    return s.withColumn("ts_text", ts_text).withColumn("ts", parse_export_timestamp(ts_text, mode))


def with_timestamps(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """Data lines of :func:`parse_lines`; lines that come from there are not parsed again."""
    data = lines.where(F.col("line_no") > 0)
    return data if "fields" in data.columns else parse_lines(data, mode)


def drop_bad_timestamps(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """Kept lines (two fields or more) whose timestamp parses; the line's other cells go with it."""
    t = with_timestamps(lines, mode)
    return t.where((F.size("fields") >= 2) & F.col("ts").isNotNull())


def unpivot_sensors(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """One row per cell of each kept line: ``sensor`` is its 1-based position, ``cell`` its text."""
    kept = drop_bad_timestamps(lines, mode)
    cells = F.slice("fields", 2, F.size("fields") - 1)
    return kept.select("file_name", "line_no", "ts", F.posexplode(cells).alias("p", "cell")).select(
        "file_name", "line_no", (F.col("p") + 1).cast("int").alias("sensor"), "ts", "cell"
    )


def parse_values(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """Cells read as doubles by Java's rules; failing cells are dropped alone."""
    cells = unpivot_sensors(lines, mode).withColumn("value", parse_java_double(F.col("cell")))
    return cells.where(F.col("value").isNotNull()).select("file_name", "line_no", "sensor", "ts", "value")


def load_readings(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """The clean long readings table: every score -1, ``seq`` ranking readings in a file.

    ``seq`` orders a file's readings by (line_no, sensor) from 0.  It is
    computed per file from a per-line count of readings and a running
    offset, with the same two-phase numbering as series (a file is never
    sorted in one task).
    """
    vals = parse_values(lines, mode)
    numbered = number_series(vals, ["file_name"], ["line_no", "sensor"], pos_col="seq", bucket_width=LINES_PER_BUCKET)
    return numbered.select(
        "file_name", "line_no", "sensor", "seq", "ts", "value", F.lit(-1.0).alias("anomaly_score")
    )


def rejected_records(lines: DataFrame, mode: str = "iso") -> DataFrame:
    """Every skipped line or cell with its reason: ``short_row``, ``bad_timestamp`` or ``bad_value``."""
    t = with_timestamps(lines, mode)
    n = F.size("fields")
    short = t.where(n <= 1).select(
        "file_name", "line_no", F.lit(None).cast("int").alias("sensor"), F.lit("short_row").alias("reason"),
        F.col("text").alias("raw"),
    )
    bad_ts = t.where((n >= 2) & F.col("ts").isNull()).select(
        "file_name", "line_no", F.lit(None).cast("int").alias("sensor"), F.lit("bad_timestamp").alias("reason"),
        F.col("ts_text").alias("raw"),
    )
    cells = t.where((n >= 2) & F.col("ts").isNotNull()).select(
        "file_name", "line_no", F.posexplode(F.slice("fields", 2, n - 1)).alias("p", "cell")
    )
    bad_val = cells.where(parse_java_double(F.col("cell")).isNull()).select(
        "file_name", "line_no", (F.col("p") + 1).cast("int").alias("sensor"), F.lit("bad_value").alias("reason"),
        F.col("cell").alias("raw"),
    )
    return short.unionByName(bad_ts).unionByName(bad_val)


def ragged_rows(lines: DataFrame) -> DataFrame:
    """Data lines (two fields or more) whose field count differs from their file's header."""
    s = split_lines(lines, include_header=True).withColumn("n_fields", F.size("fields"))
    headers = s.where(F.col("line_no") == 0).select("file_name", F.col("n_fields").alias("header_fields"))
    data = s.where((F.col("line_no") > 0) & (F.col("n_fields") >= 2))
    # One header row per file: a small side the planner may broadcast
    # once its measured size is known.
    j = data.join(headers, on="file_name")
    return j.where(F.col("n_fields") != F.col("header_fields")).select(
        "file_name", "line_no", "header_fields", "n_fields", (F.col("n_fields") - F.col("header_fields")).alias("extra")
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """Each export's header names by sensor position (byte order mark removed)."""
    h = lines.where(F.col("line_no") == 0)
    text = F.regexp_replace(strip_cr(F.col("line")), "^﻿", "")
    fields = split_fields(text)
    h = h.select("file_name", fields.alias("fields"))
    return h.select(
        "file_name", F.col("fields")[0].alias("time_column"),
        F.posexplode(F.slice("fields", 2, F.size("fields") - 1)).alias("p", "name"),
    ).select("file_name", (F.col("p") + 1).cast("int").alias("position"), "name", "time_column")
