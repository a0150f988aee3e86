"""Windows described by ranking in pieces equal windows gathered into one record."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from fencepost.operators import sequence
from fencepost.operators.scoring import detect_anomalies, window_stats
from fencepost.operators.stats import ranked_window_stats
from fencepost.sources.readings import numbered_readings
from fencepost.sources.tables import read_table

NAN, INF = float("nan"), float("inf")


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("window", [100, 7])
def test_ranked_path_equals_gathered_path(spark, sf001, window):
    r = read_table(spark, sf001, "readings").where(F.col("value").isNotNull())
    args = (r, "sensor_id", "seq", ["seq", "ts", "value"], window, "tukey")
    gathered = detect_anomalies(*args, dedupe=["seq"], keep_stats=True)
    ranked = detect_anomalies(*args, dedupe=["seq"], keep_stats=True, ranked=True)
    assert gathered.columns == ranked.columns
    assert _rows(gathered) == _rows(ranked)


def test_ranked_edge_windows(spark):
    windows = [
        [NAN, NAN, NAN, NAN],           # nothing to rank: quartiles NaN
        [5.0, 5.0, 5.0, 5.0],           # one value throughout
        [1.0, NAN, 2.0, 3.0],           # NaN takes a slot, not a rank
        [1.0, 2.0, 3.0, INF],
        [-INF, 1.0, 2.0, INF],
        [-0.0, 0.0, 0.0, -0.0],
        [4.0, 3.0, 2.0, 1.0],           # arrival order is not value order
        [7.0, 1.0, 7.0, 1.0],
        [None, 1.0, 2.0, 3.0],          # a missing value takes a slot, not a rank
        [None, None, NAN, None],
    ]
    data = [(k, i, v) for k, w in enumerate(windows) for i, v in enumerate(w)]
    data += [(0, 10, 9.0)]               # an open tail, withheld
    df = spark.createDataFrame(data, "k int, seq long, value double").repartition(3)
    gathered = window_stats(df, ["k"], ["seq"], 4)
    ranked = window_stats(df, ["k"], ["seq"], 4, ranked=True)
    assert _rows(gathered) == _rows(ranked)
    assert ranked.count() == len(windows)
    for path in (False, True):
        scored = detect_anomalies(df, "k", "seq", ["seq", "value"], 4, "tukey", ranked=path)
        assert {r.anomaly_score for r in scored.where(F.col("value").isNull()).collect()} == {-1.0}
        assert scored.where((F.col("k") == 8) & (F.col("seq") == 3)).first().anomaly_score == 0.5


def test_ranked_windows_are_not_gathered(spark):
    n = 70_000
    df = spark.range(2 * n + 5).select(
        (F.col("id") % 2).alias("k"), F.col("id").alias("seq"), (F.col("id") % 1000).cast("double").alias("value")
    )
    out = detect_anomalies(df, "k", "seq", ["seq", "value"], n, "tukey", keep_stats=True, ranked=True)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain(extended=True)
    assert "sort_array" not in plan.getvalue()
    stats = {(r.k, r.q1, r.q3) for r in out.select("k", "q1", "q3").distinct().collect()}
    small = window_stats(df, ["k"], ["seq"], n, ranked=False)
    assert stats == {(r.k, r.q1, r.q3) for r in small.collect()}
    assert out.count() == 2 * n


@pytest.mark.parametrize("window", [100, 7])
def test_time_spans_without_gathering(spark, sf001, window):
    from fencepost.plans.readings_jobs import window_time_spans

    gathered = window_time_spans(spark, sf001, window)
    by_rows = window_time_spans(spark, sf001, window, gathered=False)
    assert gathered.schema == by_rows.schema
    assert _rows(gathered) == _rows(by_rows)


def test_large_tables_are_numbered_in_more_partitions(spark, monkeypatch):
    rows = spark.range(4000).selectExpr("id as seq", "id % 3 as sensor_id", "timestamp_seconds(id) as ts", "double(id % 17) as value")
    usual = {r.seq: r.pos for r in numbered_readings(rows).collect()}
    assert sequence.partitions_for(rows) is None
    monkeypatch.setattr(sequence, "ROWS_PER_PARTITION", 40)
    numbered = numbered_readings(rows)
    assert numbered.rdd.getNumPartitions() == 100
    assert {r.seq: r.pos for r in numbered.collect()} == usual


def test_ranking_in_a_given_number_of_pieces(spark):
    rows = spark.range(3000).selectExpr("id % 2 as sensor_id", "id div 700 as window_id", "id as pos", "double(id * 37 % 101) as value")
    assert _rows(ranked_window_stats(rows, ["sensor_id"], num_partitions=23)) == _rows(ranked_window_stats(rows, ["sensor_id"]))
