"""Hard negatives against sorting all rows by their exact scores."""

import math
import random

from pyspark.sql import functions as F

from fencepost.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, positives, negatives):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(-s, i) for s, i, other in scored if other != label and -30 * score <= -100 * s <= -90 * score][:negatives]
            out += [(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_those_of_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(H, "VECTORS", 60)  # several blocks on either side
    monkeypatch.setattr(H, "ANCHORS", 15)
    choose = random.Random(7)
    centres = [[choose.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, [float(round(c + choose.gauss(0, 0.2), 2)) for c in centres[choose.randrange(4)]], choose.randrange(3), "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3, "x") for i in range(30)]  # equal vectors give ties
    rows += [(400, None, 1, "x"), (410, rows[3][1], None, "x"), (420, [None] * 20, 1, "x"), (430, [float("nan")] * 20, 1, "x"), (440, [0.0] * 20, 1, "x"), (450, [math.inf] * 20, 1, "x"), (None, rows[5][1], 1, "x")]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=6)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 3, 6)


def test_repeated_short_and_missing_rows(spark):
    rows = [(0, [1.0, 1.0], 1, "x"), (0, [1.0, 1.0], 1, "x"), (1, [1.0], 1, "x"), (2, [0.5, 0.0], 2, "x")]
    mined = lambda frame: sorted(map(tuple, H.hard_negatives(frame, F.col("vec_id") == 0).collect()))
    assert mined(spark.createDataFrame(rows, SCHEMA)) == [(0, 1, 1, 2, 65536, 32768)]
    assert mined(spark.createDataFrame([], SCHEMA)) == []
