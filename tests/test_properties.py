"""Properties: windows, two-phase numbering and the quantile estimator."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fencepost.operators.scoring import detect_anomalies
from fencepost.operators.sequence import number_series
from fencepost.operators.stats import finite_sorted, hf6_quantile

series = st.lists(st.tuples(st.integers(0, 4), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=120)


@settings(max_examples=12, deadline=None)
@given(rows=series, n=st.integers(1, 9), width=st.integers(1, 40))
def test_two_phase_numbering_equals_row_number(spark, rows, n, width):
    data = [(k, i * 3 + (k % 2), v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, seq long, value double")
    got = {r.seq: r.pos for r in number_series(df, ["k"], ["seq"], bucket_width=width).collect()}
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("seq")) - 1)
    assert got == {r.seq: r.pos for r in plain.collect()}
    out = detect_anomalies(df.repartition(3), "k", "seq", ["seq", "value"], n, "tukey", bucket_width=width)
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    assert out.count() == sum(n * (m // n) for m in counts.values())


def test_copies_are_dropped_without_hashing_rows(spark, capsys):
    rows = spark.createDataFrame([(k, seq, seq / 2) for k, seq in [(1, 9), (1, 4), (2, 4), (1, 9), (1, 7), (2, 4)]], "k int, seq long, value double")
    numbered = number_series(rows, ["k"], ["seq"], dedupe=["seq"], bucket_width=5, total_col="n")
    assert sorted(map(tuple, numbered.select("k", "seq", "value", "pos", "n").collect())) == [
        (1, 4, 2.0, 0, 3), (1, 7, 3.5, 1, 3), (1, 9, 4.5, 2, 3), (2, 4, 2.0, 0, 1)
    ]
    capsys.readouterr()
    numbered.explain()
    # a hash table of whole rows would keep the first value of each
    assert "first(" not in capsys.readouterr().out


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.floats(-1e9, 1e9, allow_nan=False), min_size=1, max_size=60))
def test_quartiles_match_weibull(spark, values):
    df = spark.createDataFrame([(values,)], "v array<double>")
    s = finite_sorted(F.col("v"))
    q1, q3 = df.select(hf6_quantile(s, 0.25), hf6_quantile(s, 0.75)).first()
    w1, w3 = np.quantile(np.array(values), [0.25, 0.75], method="weibull")
    assert np.isclose(q1, w1, rtol=1e-12, atol=1e-6) and np.isclose(q3, w3, rtol=1e-12, atol=1e-6)


def test_repartitioning_changes_nothing(spark, sf0001):
    from fencepost.sources.readings import score_readings
    from fencepost.sources.tables import read_table

    r = read_table(spark, sf0001, "readings")
    a = score_readings(r, 100, "tukey").select("seq", "anomaly_score")
    b = score_readings(r.repartition(7, "value"), 100, "tukey", bucket_width=97).select("seq", "anomaly_score")
    assert sorted(a.collect()) == sorted(b.collect())
