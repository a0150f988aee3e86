"""Export columns compared with the collector log, and the nearest row in time."""

import math
import random
import statistics

from pyspark.sql import functions as F

from fencepost.operators.nearest import join_nearest
from tests.test_sites import table


def test_nearest_equals_comparing_all(spark):
    draw = random.Random(3)
    times = lambda n: [(draw.randrange(3), draw.randrange(0, 40_000)) for _ in range(n)]
    left, right = times(400), list(dict.fromkeys(times(300)))
    frame = lambda rows: spark.createDataFrame([(k, t, float(i)) for i, (k, t) in enumerate(rows)], "k int, t long, value double").select(
        "k", F.timestamp_seconds("t").alias("ts"), "value")
    out = join_nearest(frame(left), frame(right), ["k"], 300)
    expected = []
    for i, (k, t) in enumerate(left):
        near = min(((abs(t - u), u, j) for j, (key, u) in enumerate(right) if key == k), default=(math.inf,))
        if near[0] <= 300:
            expected.append((float(i), float(near[2])))
    assert sorted((r.value, r.near_value) for r in out.collect()) == expected
