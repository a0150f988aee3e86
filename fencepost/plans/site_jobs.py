"""Jobs that bring the collector log, the logger exports and the channel map together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.functions.timestamps import epoch_millis, utc_hour
from fencepost.operators import points as P
from fencepost.operators.scoring import detect_anomalies
from fencepost.operators.wiring import join_wired, site_spans, wired_spans
from fencepost.plans.sinks import write_line_protocol
from fencepost.session import work_dir
from fencepost.sources import wide_csv as W
from fencepost.sources.readings import score_readings
from fencepost.sources.tables import read_table

#: Readings are numbered by device time in buckets of this many microseconds, about 19 hours.
TIME_BUCKET = 1 << 36


def site_outlier_hours(spark: SparkSession, tables: str, window: int = 100) -> DataFrame:
    """Per site and UTC hour: how many of its sensors reported, and how many had a high outlier (Tukey).

    Many sensors at once point to an event on site, a single one to a fault of its own.
    """
    scored = score_readings(read_table(spark, tables, "readings"), window, "tukey").select("sensor_id", "ts", "anomaly_score")
    at_site = join_wired(scored, site_spans(read_table(spark, tables, "sensor_channels")), ["sensor_id"])
    per_sensor = at_site.groupBy("site", utc_hour(F.col("ts")).alias("hour"), "sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("anomaly_score") == 1.0).cast("int")).alias("high")
    )
    out = per_sensor.groupBy("site", "hour").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_sensors"), F.sum("high").alias("n_sensors_high")
    )
    return out.withColumn("share_high", F.col("n_sensors_high") / F.col("n_sensors"))


def exported_readings(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Readings of export lines with their ``logger``, ``position`` and the ``sensor_id`` that the column carried then."""
    exported = W.parse_values(lines).withColumnRenamed("sensor", "position")
    exported = exported.withColumn("logger", F.regexp_extract("file_name", r"(?s)^(.*)/", 1)).where(F.contains("file_name", F.lit("/")))
    return join_wired(exported, wired_spans(channels), ["logger", "position"])


def combine_readings(readings: DataFrame, lines: DataFrame, channels: DataFrame) -> DataFrame:
    """One reading per sensor and device time: the log's last one or, where it has none, the last one exported.

    Returns ``sensor_id``, ``ts``, ``value`` and ``source`` (``log`` or ``export``). Export columns are
    mapped to the sensor that they carried at the reading's time; columns without one are left out.
    """
    held = lambda source, seq, name, line, position: F.struct(
        F.lit(source).alias("source"), seq.cast("bigint").alias("seq"), name.alias("file_name"),
        line.cast("int").alias("line_no"), position.cast("int").alias("position"), F.col("value"),
    ).alias("held")
    zero, no_name = F.lit(0), F.lit("")
    log = readings.where("value is not null").select("sensor_id", "ts", held("log", F.col("seq"), no_name, zero, zero))
    exported = exported_readings(lines, channels).select("sensor_id", "ts", held("export", zero, F.col("file_name"), F.col("line_no"), F.col("position")))
    # "log" sorts after "export", then the later reading
    kept = log.unionByName(exported).groupBy("sensor_id", "ts").agg(F.max("held").alias("held"))
    return kept.select("sensor_id", "ts", "held.value", "held.source")


def backfill_from_exports(spark: SparkSession, tables: str, window: int = 100) -> DataFrame:
    """Fill gaps of the collector log from logger exports, score the combined series by device time, write its points.

    The combined readings, their scores and the line protocol are written to a folder of their own.
    """
    dest = work_dir(spark, "backfill")
    combined = combine_readings(*(read_table(spark, tables, name) for name in ("readings", "csv_lines", "sensor_channels")))
    combined.write.parquet(f"{dest}/readings")
    scored = detect_anomalies(
        spark.read.parquet(f"{dest}/readings"), ["sensor_id"], ["ts"], ["ts", "source", "value"], window, "default",
        bucket_col=F.unix_micros("ts"), bucket_width=TIME_BUCKET,
    )
    scored.select("sensor_id", "ts", "source", "value", "window_id", "anomaly_score").write.parquet(f"{dest}/scores")
    stored = spark.read.parquet(f"{dest}/scores")
    write_line_protocol(P.to_points(stored, "sensor_id", epoch_millis(F.col("ts"))), f"{dest}/lines")
    return stored
