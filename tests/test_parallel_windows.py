"""Count windows numbered in parallel per micro-batch, with their state carried in tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fencepost.plans.readings_jobs import collect_windows
from fencepost.sources.tables import READINGS_SCHEMA
from fencepost.streaming.parallel_windows import state_templates, window_batch, window_records

T0 = dt.datetime(2026, 2, 2)


def _readings(spark, rows):
    """Reading rows from (seq, sensor, value)."""
    data = [(q, sensor, T0 + dt.timedelta(seconds=q), v, T0) for q, sensor, v in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def _step(spark, batch, sensors, pending, window):
    numbered, nxt_sensors, nxt_pending = window_batch(batch, sensors, pending, window)
    records = window_records(numbered, window)
    # Materialise, as the stream does by writing each output.
    return ([tuple(r) for r in records.select("sensor_id", "window_id", "seqs").orderBy("sensor_id", "window_id").collect()],
            spark.createDataFrame(nxt_sensors.collect(), nxt_sensors.schema),
            spark.createDataFrame(nxt_pending.collect(), nxt_pending.schema))


def test_batches_carry_tails_and_skip_redeliveries(spark):
    first = _readings(spark, [(1, 7, 1.0), (2, 7, 2.0), (3, 7, 3.0), (4, 8, 1.0), (5, 7, None), (2, 7, 2.0)])
    sensors, pending = state_templates(first)
    out, sensors, pending = _step(spark, first, sensors, pending, 2)
    assert out == [(7, 0, [1, 2])]
    # seq 2 again (a second delivery) and seq 0, older than what sensor 7 has taken, are dropped;
    # sensor 8's tail from the first batch is completed.
    second = _readings(spark, [(2, 7, 2.0), (0, 7, 9.0), (6, 7, 4.0), (7, 8, 5.0), (8, 9, 6.0)])
    out2, sensors2, pending2 = _step(spark, second, sensors, pending, 2)
    assert out2 == [(7, 1, [3, 6]), (8, 0, [4, 7])]
    state = {r.sensor_id: (r.next_window_id, r.last_key.seq) for r in sensors2.collect()}
    assert state == {7: (2, 6), 8: (1, 7), 9: (0, 8)}
    assert [r.seq for r in pending2.collect()] == [8]
    # A replayed batch from the same state gives the same result.
    assert _step(spark, second, sensors, pending, 2)[0] == out2


def test_batches_in_seq_order_equal_the_batch_job(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    sensors, pending = state_templates(readings)
    got = []
    cuts = [int(q) for q in readings.approxQuantile("seq", [0.3, 0.6], 0.0)]
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = readings.where((F.lit(lo).isNull() | (F.col("seq") >= F.lit(lo))) & (F.lit(hi).isNull() | (F.col("seq") < F.lit(hi))))
        numbered, nxt_sensors, nxt_pending = window_batch(part, sensors, pending, 100)
        got += [(r.sensor_id, r.window_id, list(r.seqs)) for r in window_records(numbered, 100).collect()]
        sensors = spark.createDataFrame(nxt_sensors.collect(), nxt_sensors.schema)
        pending = spark.createDataFrame(nxt_pending.collect(), nxt_pending.schema)
    expected = [(r.sensor_id, r.window_id, list(r.seqs)) for r in collect_windows(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)
