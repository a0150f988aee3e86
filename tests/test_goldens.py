"""Hand-worked cases: quartiles, scores, dirty CSV and count windows."""

import math

import pytest
from pyspark.sql import functions as F

from fencepost.operators.scoring import detect_anomalies
from fencepost.sources import wide_csv as W

NAN, INF = float("nan"), float("inf")

# (values, q1, q3, default scores, tukey scores)
SINGLE_WINDOWS = [
    ([1, 2, 3, 4], 1.25, 3.75, [0, 0, 0, 0.5], [0.5] * 4),
    ([1, 2, 3, 4, 5, 6, 12], 2, 6, [0, 0, 0, 0, 0, 0.5, 1], [0.5] * 6 + [1]),
    ([-4, 2, 3, 4, 5, 6, 12], 2, 6, [0, 0, 0, 0, 0, 0.5, 1], [0.5] * 6 + [1]),
    ([-5, 2, 3, 4, 5, 6, 11], 2, 6, [0, 0, 0, 0, 0, 0.5, 0.5], [0] + [0.5] * 6),
    ([101, 102, 103, 104], 101.25, 103.75, [1] * 4, [0.5] * 4),
    ([5, 5, 5, 5], 5, 5, [1] * 4, [1] * 4),
    ([-5, -5, -5, -5], -5, -5, [0] * 4, [1] * 4),
    ([7], 7, 7, [1], [1]),
    ([1, 3], 1, 3, [0, 0.5], [0.5, 0.5]),
    ([1, NAN, 2, 3], 1, 3, [0, -1, 0, 0.5], [0.5, -1, 0.5, 0.5]),
    ([NAN, NAN], NAN, NAN, [-1, -1], [-1, -1]),
    ([1, 2, 3, INF], 1.25, INF, [0, 0, 0, 1], [0.5, 0.5, 0.5, 1]),
    ([1, 2, 3, 4, 5, 6, INF], 2, NAN, [-1] * 7, [-1] * 7),
    (list(range(1, 101)), 25.25, 75.75, [0] * 75 + [0.5] * 25, [0.5] * 100),
]


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("case", range(len(SINGLE_WINDOWS)))
@pytest.mark.parametrize("method", ["default", "tukey"])
def test_single_window(spark, case, method):
    values, q1, q3, d, t = SINGLE_WINDOWS[case]
    rows = [(1, i, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sensor int, seq long, value double")
    out = detect_anomalies(df, "sensor", "seq", ["seq", "value"], len(values), method, keep_stats=True)
    got = sorted(out.collect(), key=lambda r: r.seq)
    assert len(got) == len(values)
    assert all(_same(r.q1, float(q1)) and _same(r.q3, float(q3)) for r in got)
    want = d if method == "default" else t
    assert [r.anomaly_score for r in got] == [float(x) for x in want]


# Made-up export for the test: ragged rows, bad cells and bad timestamps.
DIRTY_EXPORT = [
    "Date,Sensor-1,Sensor-2,Sensor-3",
    "2017-01-01T00:00:00Z,215.304292299079,10,1e2",
    "2017-01-01T01:00:00Z,,20,abc",
    "2017-01-01T02:00:00Z",
    "",
    "not-a-date,1,2,3",
    ",1,2,3",
    '2017-01-01T03:00:00Z, 4.5 ,"6.5",NaN',
    "2017-01-01T12:30:00Z,7",
    "2017-01-01T13:00:00Z,8,9,10,11",
    "2017-02-30T01:00:00Z,12,inf,1.5d",
]


@pytest.fixture
def dirty_lines(spark):
    rows = [("f.csv", i, line) for i, line in enumerate(DIRTY_EXPORT)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_dirty_csv_compat(dirty_lines):
    r = W.load_readings(dirty_lines, "compat")
    got = sorted((x.line_no, x.sensor, x.value) for x in r.collect())
    nan = [g for g in got if math.isnan(g[2])]
    assert len(got) == 14 and nan == [g for g in got if (g[0], g[1]) == (7, 3)]
    assert [g for g in got if not math.isnan(g[2])] == [
        (1, 1, 215.304292299079), (1, 2, 10.0), (1, 3, 100.0), (2, 2, 20.0), (7, 1, 4.5), (7, 2, 6.5),
        (8, 1, 7.0), (9, 1, 8.0), (9, 2, 9.0), (9, 3, 10.0), (9, 4, 11.0), (10, 1, 12.0), (10, 3, 1.5),
    ]
    ts = {x.line_no: x.ts for x in r.collect()}
    assert ts[8].strftime("%H:%M") == "00:30"
    assert ts[10].strftime("%m-%d %H:%M") == "03-02 01:00"
    rej = sorted((x.line_no, x.sensor, x.reason) for x in W.rejected_records(dirty_lines, "compat").collect())
    assert sorted(rej, key=str) == sorted([
        (2, 1, "bad_value"), (2, 3, "bad_value"), (3, None, "short_row"), (4, None, "short_row"),
        (5, None, "bad_timestamp"), (6, None, "bad_timestamp"), (10, 2, "bad_value"),
    ], key=str)


def test_dirty_csv_iso(dirty_lines):
    r = W.load_readings(dirty_lines, "iso").collect()
    assert len(r) == 12
    assert {x.ts.strftime("%H:%M") for x in r if x.line_no == 8} == {"12:30"}
    rej = W.rejected_records(dirty_lines, "iso").where(F.col("line_no") == 10).collect()
    assert [(x.sensor, x.reason, x.raw) for x in rej] == [(None, "bad_timestamp", "2017-02-30T01:00:00Z")]


def test_count_windows_follow_arrival_not_time(dirty_lines):
    readings = W.load_readings(dirty_lines, "compat")
    expect = {
        (1, 0): ([215.304292299079, 4.5], [0, 0], [0.5, 0.5]),
        (1, 1): ([7, 8], [1, 1], [0.5, 0.5]),
        (2, 0): ([10, 20], [0, 0.5], [0.5, 0.5]),
        (2, 1): ([6.5, 9], [0.5, 1], [0.5, 0.5]),
        (3, 0): ([100, NAN], [1, -1], [1, -1]),
        (3, 1): ([10, 1.5], [0, 0], [0.5, 0.5]),
    }
    for method, col in (("default", 1), ("tukey", 2)):
        out = detect_anomalies(readings, ["file_name", "sensor"], ["line_no"], ["line_no", "value"], 2, method)
        got = {}
        for x in sorted(out.collect(), key=lambda r: r.line_no):
            got.setdefault((x.sensor, x.window_id), []).append((x.value, x.anomaly_score))
        assert set(got) == set(expect)
        for k, v in expect.items():
            vals = [a for a, _ in got[k]]
            assert all(_same(float(a), float(b)) for a, b in zip(vals, v[0]))
            assert [s for _, s in got[k]] == [float(s) for s in v[col]]
