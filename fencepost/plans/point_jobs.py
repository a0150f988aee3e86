"""Jobs over the store's point-write log (table ``point_log``).

They show what a reader of the store sees: the last write per point
identity, values silently overwritten, batches delivered twice, and
readings kept under more than one score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencepost.operators import points as P
from fencepost.session import work_dir
from fencepost.sources.tables import read_table


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return P.parse_point_lines(read_table(spark, tables, "point_log"))


def parse_point_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line-protocol text parsed into columns, malformed lines flagged."""
    return _parsed(spark, tables).select(
        "write_id", "batch_id", "ok", "problem", "measurement", "sensor_tag", "score_tag", "value", "time_ms"
    )


def latest_points(spark: SparkSession, tables: str) -> DataFrame:
    """The last write of each point identity."""
    return P.latest_points(_parsed(spark, tables))


def point_overwrites(spark: SparkSession, tables: str) -> DataFrame:
    """Point identities written with different values."""
    return P.point_overwrites(_parsed(spark, tables))


def point_replays(spark: SparkSession, tables: str) -> DataFrame:
    """Write batches received more than once."""
    return P.point_replays(read_table(spark, tables, "point_log"))


def rescored_points(spark: SparkSession, tables: str) -> DataFrame:
    """Readings held under more than one score tag."""
    return P.rescored_points(_parsed(spark, tables))


def downsample_points(spark: SparkSession, tables: str) -> DataFrame:
    """Daily value range, mean and score counts per series of the store, written as a table for long-term keeping."""
    path = work_dir(spark, "daily-points") + "/daily"
    P.daily_points(_parsed(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)
