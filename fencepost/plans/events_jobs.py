"""Scoring the shared events table as sensor data.

The event type (or the user) is the sensor, ``value`` the measurement and
``event_id`` the arrival order.  Rows equal in every column count once;
rows with a null key or value take no place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencepost.sources.readings import score_events
from fencepost.sources.tables import read_table


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "events")


def detect_anomalies_events(spark: SparkSession, tables: str, window: int = 100) -> DataFrame:
    """Tukey scores of events per event type, windows of ``window`` by event id."""
    s = score_events(_events(spark, tables), "event_type", window, "tukey")
    return s.select("event_id", "event_type", "window_id", "ts", "value", "anomaly_score")


def detect_anomalies_events_default(spark: SparkSession, tables: str, window: int = 100) -> DataFrame:
    """Default-method scores of events per event type, windows of 100."""
    s = score_events(_events(spark, tables), "event_type", window, "default")
    return s.select("event_id", "event_type", "window_id", "value", "anomaly_score")


def score_tukey_events_n7(spark: SparkSession, tables: str) -> DataFrame:
    """Tukey scores of events per event type with short windows of 7."""
    s = score_events(_events(spark, tables), "event_type", 7, "tukey")
    return s.select("event_id", "event_type", "window_id", "value", "anomaly_score")


def user_windows_events_n7(spark: SparkSession, tables: str) -> DataFrame:
    """Many-key scoring: each user's event values in windows of 7, default method."""
    s = score_events(_events(spark, tables), "user_id", 7, "default")
    return s.select("event_id", "user_id", "window_id", "value", "anomaly_score")
