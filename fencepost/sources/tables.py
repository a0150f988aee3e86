"""Reading the input tables.

Tables are Parquet datasets under one folder, one dataset per table name.
Reads use declared schemas where the job depends on exact types, so nothing
is inferred, and projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "seq bigint, sensor_id bigint, ts timestamp, value double, received_at timestamp"
CSV_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
POINT_LOG_SCHEMA = "write_id bigint, batch_id bigint, received_at timestamp, line string"
DETECTOR_RUNS_SCHEMA = (
    "run_id bigint, submitted_at timestamp, input_path string, dbname string, window_arg string, method_arg string"
)
CHANNELS_SCHEMA = "channel_id bigint, logger string, position int, sensor_id bigint, wired_at timestamp"
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "point_log": POINT_LOG_SCHEMA,
    "detector_runs": DETECTOR_RUNS_SCHEMA,
    "sensor_channels": CHANNELS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
