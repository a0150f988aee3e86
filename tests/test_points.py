"""Point shaping, line protocol files and reading the write log back."""

import gzip
import glob
import os

from pyspark.sql import functions as F

from fencepost.operators import points as P


def _points(spark, rows):
    df = spark.createDataFrame(rows, "sensor_id long, anomaly_score double, value double, time_ms long")
    return P.to_points(df, "sensor_id", F.col("time_ms"))


def test_line_spelling(spark):
    pts = _points(spark, [(1, 0.5, 215.304292299079, 1483228800000), (7, 0.0, 1.2e7, 5), (8, -1.0, 2.5e-4, 6),
                          (9, 1.0, -999.0, 7)])
    lines = sorted(r.line for r in P.with_lines(pts).collect())
    assert lines == sorted([
        "measurements,anomalyScore=0.5,sensorId=1 value=215.304292299079 1483228800000",
        "measurements,anomalyScore=0.0,sensorId=7 value=1.2E7 5",
        "measurements,anomalyScore=-1.0,sensorId=8 value=2.5E-4 6",
        "measurements,anomalyScore=1.0,sensorId=9 value=-999.0 7",
    ])


def test_tag_escaping(spark):
    df = spark.createDataFrame([("a b,c=d",)], "s string")
    assert df.select(P.escape_tag(F.col("s"))).first()[0] == "a\\ b\\,c\\=d"


# Made-up write log for the test, including malformed lines.
LOG = [
    (1, 1, "measurements,anomalyScore=0.5,sensorId=5 value=12.5 1770739697000"),
    (2, 1, "measurements,sensorId=5,anomalyScore=0.5 value=13.0 1770739697000"),
    (3, 1, "measurements,sensorId=5,anomalyScore=1.0 value=13.0 1770739697000"),
    (4, 2, "measurements,anomalyScore=0.5,sensorId=5 value=NaN 1770739697000"),
    (5, 2, "measurements,anomalyScore=0.5,sensorId=5 value= 1770739697000"),
    (6, 2, "measurements,anomalyScore=0.5,sensorId=5 value=1.0"),
    (7, 2, "measurements,anomalyScore=0.5,sensorId=5 value=1.0 1770739697000000000"),
    (8, 2, "measurements,anomalyScore=0.5,sensorId=line\\ 3\\,west value=1.0 1"),
    (9, 2, "measurements,anomaly=0.5,sensorId=5 value=1.0 1"),
    (10, 2, "measurements,anomalyScore=0.5,sensorId=6 value=1.2E7 12"),
]


def _log(spark):
    return spark.createDataFrame(
        [(w, b, line) for w, b, line in LOG], "write_id long, batch_id long, line string"
    ).withColumn("received_at", F.current_timestamp())


def test_parse_point_lines(spark):
    got = {r.write_id: r for r in P.parse_point_lines(_log(spark)).collect()}
    assert [got[i].problem for i in range(1, 11)] == [
        None, None, None, "value", "value", "time", "time", "sensor", "format", None]
    assert got[2].sensor_tag == "5" and got[2].score_tag == "0.5" and got[2].value == 13.0
    assert got[10].value == 1.2e7 and got[10].time_ms == 12
    assert got[4].value is None and not got[4].ok


def test_latest_overwrites_and_rescores(spark):
    parsed = P.parse_point_lines(_log(spark))
    latest = {(r.sensor_tag, r.score_tag, r.time_ms): r for r in P.latest_points(parsed).collect()}
    assert latest[("5", "0.5", 1770739697000)].value == 13.0
    assert latest[("5", "0.5", 1770739697000)].n_writes == 2
    assert latest[("5", "1.0", 1770739697000)].write_id == 3
    ow = P.point_overwrites(parsed).collect()
    assert [(r.first_value, r.last_value, r.n_values) for r in ow] == [(12.5, 13.0, 2)]
    rs = P.rescored_points(parsed).collect()
    assert [(r.sensor_tag, r.scores, r.latest_score) for r in rs] == [("5", ["0.5", "1.0"], "1.0")]
