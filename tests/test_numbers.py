"""Doubles are spelled as short as Python spells them, in Java's layout."""

import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from fencepost.functions.numbers import java_double_text


def java_layout(value: float) -> str:
    sign, digits, exponent = Decimal(repr(value)).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    first = exponent + len(digits) - 1 if value else 0
    if 0 <= first < 7:
        text = text.ljust(first + 1, "0")
        out = f"{text[: first + 1]}.{text[first + 1 :] or '0'}"
    elif -3 <= first < 0:
        out = f"0.{'0' * (-first - 1)}{text}"
    else:
        out = f"{text[0]}.{text[1:] or '0'}E{first}"
    return "-" * sign + out


def test_shortest_spelling(spark):
    choose = random.Random(1)
    values = [1e23, 2e23, -1e23, 0.0, -0.0, 1.0, 1e7, 9999999.999999998, 0.001, 0.0009999999999999998, 123456.7890123456, 2.0**53, 1.7976931348623157e308]
    values += [choose.uniform(-1000, 1000) for _ in range(30_000)] + [choose.uniform(0, 1) * 10.0 ** choose.randint(-9, 25) for _ in range(20_000)]
    values += [v for v in (struct.unpack("<d", choose.randbytes(8))[0] for _ in range(60_000)) if math.isfinite(v) and abs(v) > 1e-300]
    frame = spark.createDataFrame([(v,) for v in values], "value double")
    found = frame.select("value", java_double_text(F.col("value")).alias("text")).collect()
    assert len(found) > 100_000
    other = [(r.value, r.text) for r in found if r.text != java_layout(r.value)]
    # of several numbers that are equally short, another one may be chosen
    assert [(v, t) for v, t in other if float(t) != v or len(t) != len(java_layout(v))][:5] == []
    assert len(other) < len(found) / 500


def test_values_that_are_no_numbers(spark):
    frame = spark.createDataFrame([(1, math.nan), (2, math.inf), (3, -math.inf), (4, None)], "id int, value double")
    assert [r[0] for r in frame.orderBy("id").select(java_double_text(F.col("value"))).collect()] == ["NaN", "Infinity", "-Infinity", None]
