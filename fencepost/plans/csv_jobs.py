"""Jobs over wide CSV exports.

Each function takes a session and the folder holding the tables and reads
``csv_lines`` – one row per physical line of an export file, as
:func:`fencepost.sources.wide_csv.read_export_lines` produces from files.
The whole job (:func:`csv_to_points`) checks its options, loads readings
and a rejects quarantine, scores windows per (file, sensor) and writes line
protocol per file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.timestamps import epoch_millis, parse_compat_utc, parse_iso_utc
from fencepost.operators import points as P
from fencepost.operators.scoring import detect_anomalies
from fencepost.plans.options import check_options
from fencepost.plans.sinks import write_line_protocol
from fencepost.session import work_dir
from fencepost.sources import wide_csv as W
from fencepost.sources.tables import read_table

log = logging.getLogger(__name__)

POINT_COLUMNS = ["file_name", "line_no", "sensor", "window_id", "time_ms", "sensor_tag", "score_tag", "value", "line"]


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "csv_lines").select("file_name", "line_no", "line")


def scan_wide_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines by position: field count, timestamp text and the cells after it."""
    return W.scan_wide_csv(_lines(spark, tables))


def drop_short_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines with a timestamp and at least one more field."""
    return W.drop_short_rows(_lines(spark, tables))


def drop_bad_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Kept lines whose timestamp parses strictly, with that instant."""
    return W.drop_bad_timestamps(_lines(spark, tables)).select("file_name", "line_no", "ts")


def unpivot_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """One row per cell of each kept line, named by position."""
    return W.unpivot_sensors(_lines(spark, tables))


def parse_values(spark: SparkSession, tables: str) -> DataFrame:
    """Cells that read as doubles by Java's rules."""
    return W.parse_values(_lines(spark, tables))


def parse_timestamps_iso(spark: SparkSession, tables: str) -> DataFrame:
    """Field 0 of every data line read strictly as UTC, null where it fails."""
    return W.with_timestamps(_lines(spark, tables), "iso").select("file_name", "line_no", "ts_text", "ts")


def parse_timestamps_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Field 0 read leniently as the original 12-hour pattern did."""
    return W.with_timestamps(_lines(spark, tables), "compat").select("file_name", "line_no", "ts_text", "ts")


def timestamp_mode_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose timestamp reads differently under strict and lenient parsing.

    Both readings are columns of one projection, so no join is needed.
    """
    s = W.split_lines(_lines(spark, tables)).withColumn("ts_text", F.col("fields")[0])
    s = s.select("file_name", "line_no", "ts_text", parse_iso_utc(F.col("ts_text")).alias("ts_iso"),
                 parse_compat_utc(F.col("ts_text")).alias("ts_compat"))
    return s.where(~F.col("ts_iso").eqNullSafe(F.col("ts_compat")))


def load_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The clean long readings table of all exports, scores set to -1."""
    return W.load_readings(_lines(spark, tables))


def rejected_records(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine: every skipped line or cell with its reason."""
    return W.rejected_records(_lines(spark, tables))


def ragged_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return W.ragged_rows(_lines(spark, tables))


def header_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Header names by sensor position, for labelling positional sensor ids."""
    return W.header_columns(_lines(spark, tables))


def csv_series_inventory(spark: SparkSession, tables: str, window: int = 100) -> DataFrame:
    """Per file and sensor position: readings, full windows and the pending tail."""
    r = W.parse_values(_lines(spark, tables))
    out = r.groupBy("file_name", "sensor").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    nw = F.floor(F.col("n_readings") / F.lit(window)).cast("bigint")
    return out.select(
        "file_name", "sensor", "n_readings", "n_nan", nw.alias("n_windows"),
        (F.col("n_readings") - nw * F.lit(window)).alias("pending"), "first_line_no", "last_line_no",
    )


def ingest_summary(readings: DataFrame, rejects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: lines after the header, readings, rejects by reason, widest sensor, time range."""
    n_lines = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 0).alias("n_lines"))
    r = readings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_readings"), F.max("sensor").alias("max_sensor"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    reason = F.col("reason")
    j = rejects.groupBy("file_name").agg(
        F.count_if(reason == "short_row").alias("n_short_row"),
        F.count_if(reason == "bad_timestamp").alias("n_bad_timestamp"),
        F.count_if(reason == "bad_value").alias("n_bad_value"),
    )
    out = n_lines.join(r, "file_name", "left").join(j, "file_name", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "file_name", "n_lines", F.coalesce("n_readings", z).alias("n_readings"),
        F.coalesce("n_short_row", z).alias("n_short_row"), F.coalesce("n_bad_timestamp", z).alias("n_bad_timestamp"),
        F.coalesce("n_bad_value", z).alias("n_bad_value"), "max_sensor", "first_ts", "last_ts",
    )


def ingest(lines: DataFrame, destination: str, mode: str = "iso") -> DataFrame:
    """Write the readings table and the rejects quarantine under ``destination``; return the summary.

    Lines are parsed once, into a table of their own (``parsed``). All that
    follows, the summary included, starts from stored tables.
    """
    spark = lines.sparkSession
    W.parse_lines(lines, mode).write.mode("overwrite").parquet(f"{destination}/parsed")
    lines = spark.read.parquet(f"{destination}/parsed")
    W.load_readings(lines, mode).write.mode("overwrite").parquet(f"{destination}/readings")
    W.rejected_records(lines, mode).write.mode("overwrite").parquet(f"{destination}/rejects")
    readings = spark.read.parquet(f"{destination}/readings")
    rejects = spark.read.parquet(f"{destination}/rejects")
    return ingest_summary(readings, rejects, lines)


def ingest_csv_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Load all exports into readings and quarantine tables; per-file load summary."""
    return ingest(_lines(spark, tables), work_dir(spark, "ingest"))


def score_csv_readings(readings: DataFrame, window: int, method: str) -> DataFrame:
    """Score loaded readings per (file, sensor) in line order, as points."""
    s = detect_anomalies(readings, ["file_name", "sensor"], ["line_no"], ["line_no", "ts", "value"], window, method)
    return P.to_points(s, "sensor", epoch_millis(F.col("ts")), keep=("file_name", "line_no", "sensor", "window_id"))


def export_files_to_points(spark: SparkSession, source: str, destination: str, **options) -> DataFrame:
    """:func:`csv_to_points` of every export file under ``source``, folders within it included."""
    lines = None if source is None else W.read_export_lines(spark, source)
    return csv_to_points(lines, destination, **options)


def export_files_report(spark: SparkSession, source: str, destination: str, **options) -> DataFrame:
    """:func:`export_files_to_points`, and what became of the readings of every file.

    ``n_readings`` are ``n_pending`` in open last windows, ``n_skipped`` with values that line protocol
    can't carry, and ``n_written`` points, which are counted by score.
    """
    export_files_to_points(spark, source, destination, **options)
    parsed, readings, rejects, points = (
        spark.read.parquet(f"{destination}/{name}") for name in ("parsed", "readings", "rejects", "points")
    )
    ok, tag = P.is_writable(F.col("value")), F.col("score_tag")
    scores = {"low": "0.0", "normal": "0.5", "high": "1.0", "unscorable": "-1.0"}
    counts = {"n_skipped": ~ok, "n_written": ok} | {f"n_{name}": ok & (tag == text) for name, text in scores.items()}
    per_file = points.groupBy("file_name").agg(*[F.count_if(which).alias(name) for name, which in counts.items()])
    out = ingest_summary(readings, rejects, parsed).join(per_file, "file_name", "left").na.fill(0, list(counts))
    pending = F.col("n_readings") - F.col("n_skipped") - F.col("n_written")
    return out.select("file_name", "n_lines", "n_readings", pending.alias("n_pending"), *counts)


def csv_to_points(
    lines: DataFrame,
    destination: str,
    *,
    window=None,
    method=None,
    timestamps: str = "iso",
) -> DataFrame:
    """The whole export job: options, ingest with quarantine, scoring, line protocol per file.

    ``destination`` receives ``readings`` and ``rejects`` tables, the scored
    ``points`` table and ``lines/file_name=…`` folders of gzip line protocol.
    Returns the written points (stored table), one row per line.
    """
    opts = check_options(lines, destination, window, method)
    spark = lines.sparkSession
    ingest(lines, destination, timestamps)
    readings = spark.read.parquet(f"{destination}/readings")
    pts = score_csv_readings(readings, opts.window, opts.method)
    pts.write.mode("overwrite").parquet(f"{destination}/points")
    stored = spark.read.parquet(f"{destination}/points")
    report = write_line_protocol(stored, f"{destination}/lines", partition_by="file_name")
    log.info("wrote %d points, skipped %d non-finite ones", report["written"], report["skipped_non_finite"])
    return P.with_lines(stored).select(*POINT_COLUMNS)


def csv_to_points_default(spark: SparkSession, tables: str) -> DataFrame:
    """Whole job on the exports: windows of 100, default method."""
    return csv_to_points(_lines(spark, tables), work_dir(spark, "csv-default"), window="100", method="default")


def csv_to_points_tukey(spark: SparkSession, tables: str) -> DataFrame:
    """Whole job on the exports with Tukey's method."""
    return csv_to_points(_lines(spark, tables), work_dir(spark, "csv-tukey"), window="100", method="tukey")


def csv_to_points_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Whole job with the original lenient timestamps (noon as midnight, roll-over), Tukey's method."""
    return csv_to_points(
        _lines(spark, tables), work_dir(spark, "csv-compat"), window="100", method="tukey", timestamps="compat"
    )


def compat_time_collisions(spark: SparkSession, tables: str, window: int = 100) -> DataFrame:
    """Points that land on one identity under lenient timestamps, so only the last survives."""
    readings = W.load_readings(_lines(spark, tables), "compat")
    pts = P.with_lines(score_csv_readings(readings, window, "tukey"))
    out = pts.groupBy("file_name", "sensor", "time_ms", "score_tag").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("line_no").alias("last_line_no")
    )
    return out.where(F.col("n_points") >= 2)
