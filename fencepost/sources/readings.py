"""The collector reading log as series of readings.

``readings`` holds one row per landed reading.  Rows landed twice share a
``seq`` and are equal in every column, so one reading is one distinct
``seq``.  Readings with a null value take no place in a series; NaN and
infinite values do.  Arrival order is ``seq``; device time ``ts`` plays no
part in windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.operators.scoring import detect_anomalies, scored_windows, window_rows, window_stats
from fencepost.operators.sequence import assign_windows, number_series, partitions_for

READING_FIELDS = ("seq", "ts", "value")


def numbered_readings(readings: DataFrame, window: int | None = None, total_col: str | None = None) -> DataFrame:
    """Distinct readings with a value, numbered per sensor by ascending ``seq``; ``total_col`` adds the series' length."""
    kept = readings.where(F.col("value").isNotNull())
    out = number_series(kept, ["sensor_id"], ["seq"], dedupe=["seq"], total_col=total_col, num_partitions=partitions_for(readings))
    return assign_windows(out, window) if window else out


def reading_windows(readings: DataFrame, window: int = 100) -> DataFrame:
    """Full windows of readings per sensor with ``q1``, ``q3``, ``iqr`` and ``n_values``."""
    kept = readings.where(F.col("value").isNotNull())
    return scored_windows(
        kept, ["sensor_id"], ["seq"], list(READING_FIELDS), window, dedupe=["seq"], num_partitions=partitions_for(readings)
    )


def reading_window_stats(readings: DataFrame, window: int = 100, **kw) -> DataFrame:
    """``n_values``, ``q1``, ``q3`` and ``iqr`` of every full window per sensor, one row each."""
    kept = readings.where(F.col("value").isNotNull())
    return window_stats(kept, ["sensor_id"], ["seq"], window, dedupe=["seq"], num_partitions=partitions_for(readings), **kw)


def reading_window_rows(readings: DataFrame, window: int = 100, **kw) -> DataFrame:
    """Every reading of every full window per sensor, with ``idx`` and the window's statistics."""
    kept = readings.where(F.col("value").isNotNull())
    return window_rows(kept, ["sensor_id"], ["seq"], READING_FIELDS, window, dedupe=["seq"], num_partitions=partitions_for(readings), **kw)


def score_readings(readings: DataFrame, window: int = 100, method: str = "default", **kw) -> DataFrame:
    """Score the reading log per sensor; one row per reading in a full window."""
    kept = readings.where(F.col("value").isNotNull())
    return detect_anomalies(kept, ["sensor_id"], ["seq"], READING_FIELDS, window, method, dedupe=["seq"], num_partitions=partitions_for(readings), **kw)


def events_as_readings(events: DataFrame, key: str = "event_type") -> tuple[DataFrame, list, list]:
    """Present the shared events table as sensor data.

    ``key`` is the sensor, ``value`` the measurement and ``event_id`` the
    arrival order; rows equal in every column count once and rows sharing an
    ``event_id`` are ordered by ``ts``, ``user_id``, ``value``, ``props``
    (nulls first).  Returns the filtered frame, the order and the dedupe columns.
    """
    kept = events.where(F.col(key).isNotNull() & F.col("value").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ("event_id", "ts", "user_id", "value", "props")]
    return kept, order, list(events.columns)


def score_events(events: DataFrame, key: str = "event_type", window: int = 100, method: str = "tukey") -> DataFrame:
    """Score events per ``key`` in count windows ordered by ``event_id``."""
    kept, order, dedupe = events_as_readings(events, key)
    fields = [c for c in events.columns if c != key]
    return detect_anomalies(
        kept, [key], order, fields, window, method, dedupe=dedupe, bucket_col="event_id"
    )
