"""Series-health jobs on small reading logs built here, odd rows included."""

import datetime as dt
from fencepost.plans import readings_jobs as R
from fencepost.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2026, 2, 2, 12, 0, 0)


def _tables(spark, tmp_path, rows):
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    return str(tmp_path)


def test_device_clock_faults(spark, tmp_path):
    sec = dt.timedelta(seconds=1)
    rows = [
        (1, 7, T0, 1.0, T0 + 2 * sec),                           # on time
        (2, 7, T0 + 60 * sec, 1.0, T0),                         # exactly at the tolerance: not a fault
        (3, 7, T0 + 61 * sec, None, T0),                        # ahead, null value still counts
        (3, 7, T0 + 61 * sec, None, T0),                        # the same reading landed twice
        (4, 7, T0 + 3600 * sec, 2.0, T0),                       # an hour ahead
        (5, 7, dt.datetime(1970, 1, 1, 0, 5), 3.0, T0),         # clock reset
        (6, 8, T0 - dt.timedelta(days=365), 4.0, T0),           # exactly a year late: not a fault
        (7, 8, T0 - dt.timedelta(days=365, seconds=1), 4.0, T0),  # a second more: reset
        (8, 8, T0 - dt.timedelta(days=3), 5.0, T0),             # days late only
    ]
    out = {(r.sensor_id, r.fault): r for r in R.device_clock_faults(spark, _tables(spark, tmp_path, rows)).collect()}
    assert set(out) == {(7, "ahead"), (7, "reset"), (8, "reset")}
    ahead = out[(7, "ahead")]
    assert (ahead.n_readings, ahead.first_seq, ahead.last_seq) == (2, 3, 4)
    assert (ahead.min_offset_seconds, ahead.max_offset_seconds) == (61.0, 3600.0)
    assert (out[(7, "reset")].n_readings, out[(8, "reset")].first_seq) == (1, 7)
    assert out[(8, "reset")].max_offset_seconds == -(365 * 86400 + 1)


def test_stuck_sensor_runs(spark, tmp_path):
    nan = float("nan")
    seq = iter(range(1, 10_000))
    rows = []

    def add(sensor, values):
        for v in values:
            rows.append((next(seq), sensor, T0, v, T0))

    add(1, [5.0] * 4 + [-999.0] * 3 + [1.0])
    add(2, [nan, nan, None, nan, 0.0, -0.0, 0.0])   # a null takes no place; NaN meets NaN, -0.0 meets 0.0
    add(1, [-999.0] * 2)                            # sensor 1's -999 run resumes after another value
    rows.append(rows[0])                            # a row landed twice
    out = R.stuck_sensor_runs(spark, _tables(spark, tmp_path, rows), min_length=3).collect()
    got = sorted((r.sensor_id, str(r.value), r.first_seq, r.last_seq, r.n) for r in out)
    assert got == [
        (1, "-999.0", 5, 7, 3),
        (1, "5.0", 1, 4, 4),
        (2, "0.0", 13, 15, 3),
        (2, "nan", 9, 12, 3),
    ]
