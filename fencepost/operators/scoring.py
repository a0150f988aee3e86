"""Outlier scores of readings against their window's quartiles.

Two methods, chosen when the plan is built (no per-row dispatch):

``default``
    the raw value banded at ``iqr * lower`` and ``iqr * upper``
    (1.5 and 3 by default).  The value is not centred, so a steady series
    far above zero scores 1 throughout.
``tukey``
    the value banded at Tukey's fences ``q1 - iqr * lower`` and
    ``q3 + iqr * upper`` (1.5 and 1.5 by default).

Scores: 0 below ``lo``, 0.5 from ``lo`` up to but excluding ``hi``, 1 from
``hi`` on; -1 when the value or a fence is NaN.  Under ``tukey`` 0.5 means
normal.  The NaN guard comes first because Spark orders NaN above every
number, so an unguarded chain would score NaN as 1; a missing (null)
value is guarded the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.operators.sequence import assign_windows, check_window, number_series
from fencepost.operators.stats import ranked_window_stats, with_window_stats
from fencepost.operators.windows import collect_windows, complete_rows, flatten_windows

METHODS = ("default", "tukey")

# Band multipliers per method: (lower, upper).
DEFAULT_MULTIPLIERS = {"default": (1.5, 3.0), "tukey": (1.5, 1.5)}


def check_method(method: str) -> str:
    """Method names are case-sensitive: ``default`` or ``tukey``."""
    if method not in METHODS:
        raise ValueError(f"method must be 'default' or 'tukey', got {method!r}")
    return method


def _multipliers(method: str, lower: float | None, upper: float | None) -> tuple[float, float]:
    lo_m, hi_m = DEFAULT_MULTIPLIERS[check_method(method)]
    lo_m = lo_m if lower is None else float(lower)
    hi_m = hi_m if upper is None else float(upper)
    for m in (lo_m, hi_m):
        if not (math.isfinite(m) and m > 0):
            raise ValueError("multipliers must be finite and positive")
    return lo_m, hi_m


def band_score(value: Column, lo: Column, hi: Column) -> Column:
    """0 below lo, 0.5 in [lo, hi), 1 from hi; -1 if any input is NaN or null."""
    missing = F.lit(False)
    for c in (value, lo, hi):
        missing = missing | c.isNull() | F.isnan(c)
    return (
        F.when(missing, F.lit(-1.0))
        .when(value < lo, F.lit(0.0))
        .when(value < hi, F.lit(0.5))
        .otherwise(F.lit(1.0))
    )


def fences(method: str, q1: Column, q3: Column, iqr: Column, lower: float | None = None, upper: float | None = None):
    """(lo, hi) band edges of a method."""
    lo_m, hi_m = _multipliers(method, lower, upper)
    if method == "default":
        return iqr * F.lit(lo_m), iqr * F.lit(hi_m)
    return q1 - iqr * F.lit(lo_m), q3 + iqr * F.lit(hi_m)


def score(
    method: str,
    value: Column | None = None,
    q1: Column | None = None,
    q3: Column | None = None,
    iqr: Column | None = None,
    lower: float | None = None,
    upper: float | None = None,
) -> Column:
    """Score column of a method over value and window statistics columns."""
    value = F.col("value") if value is None else value
    q1 = F.col("q1") if q1 is None else q1
    q3 = F.col("q3") if q3 is None else q3
    iqr = F.col("iqr") if iqr is None else iqr
    lo, hi = fences(method, q1, q3, iqr, lower, upper)
    return band_score(value, lo, hi)


def scored_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    fields: Sequence[str],
    window: int = 100,
    *,
    dedupe: Sequence[str] | None = None,
    bucket_col: str | Column | None = None,
    bucket_width: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Full windows of ``window`` readings per key with their quartiles and IQR.

    ``fields`` are carried in each reading of the ``readings`` array and must
    include ``value``.
    """
    check_window(window)
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    numbered = number_series(df, keys, order, dedupe=dedupe, bucket_col=bucket_col, num_partitions=num_partitions, **kw)
    windows = collect_windows(assign_windows(numbered, window), keys, fields, window)
    return with_window_stats(windows)


def describe_windows(wins: DataFrame, keys: Sequence[str], window: int, *, ranked: bool = False) -> DataFrame:
    """``n_values``, ``q1``, ``q3`` and ``iqr`` of every full window of numbered rows.

    ``wins`` carries ``pos``, ``window_id`` and ``value``.  With
    ``ranked``, for windows too large to hold in one record, values are
    ranked in pieces; both ways give the same numbers.
    """
    keys = list(keys)
    if not ranked:
        w = with_window_stats(collect_windows(wins, keys, ["value"], window))
        return w.select(*keys, "window_id", "n_values", "q1", "q3", "iqr")
    return ranked_window_stats(complete_rows(wins, keys, window), keys)


def describe_rows(
    wins: DataFrame, keys: Sequence[str], fields: Sequence[str], window: int, *, ranked: bool = False
) -> DataFrame:
    """Every reading of every full window of numbered rows, with its window's statistics.

    Columns: keys, ``window_id``, ``q1``, ``q3``, ``iqr``, ``idx`` (place in
    the window), ``pos`` and ``fields``.  Windows are gathered once and
    unfolded; with ``ranked`` they are described by
    :func:`ranked_window_stats` and their statistics joined back by window.
    """
    keys = list(keys)
    fields = list(dict.fromkeys(list(fields) + ["value"]))
    stats = ["q1", "q3", "iqr"]
    if not ranked:
        w = with_window_stats(collect_windows(wins, keys, fields, window))
        return flatten_windows(w, keep=keys + ["window_id"] + stats)
    full = complete_rows(wins, keys, window)
    described = ranked_window_stats(full, keys).select(*keys, "window_id", *stats)
    idx = (F.col("pos") - F.col("window_id") * F.lit(window)).cast("int").alias("idx")
    rest = [f for f in fields if f != "pos"]
    return full.join(described, on=keys + ["window_id"]).select(*keys, "window_id", *stats, idx, "pos", *rest)


def _windowed(df, keys, order, window, dedupe, bucket_col, bucket_width, num_partitions) -> DataFrame:
    check_window(window)
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    numbered = number_series(df, list(keys), order, dedupe=dedupe, bucket_col=bucket_col, num_partitions=num_partitions, **kw)
    return assign_windows(numbered, window)


def window_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    window: int = 100,
    *,
    dedupe: Sequence[str] | None = None,
    bucket_col: str | Column | None = None,
    bucket_width: int | None = None,
    num_partitions: int | None = None,
    ranked: bool = False,
) -> DataFrame:
    """:func:`describe_windows` of ``df`` numbered per key in ``order``."""
    wins = _windowed(df, keys, order, window, dedupe, bucket_col, bucket_width, num_partitions)
    return describe_windows(wins, keys, window, ranked=ranked)


def window_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    fields: Sequence[str],
    window: int = 100,
    *,
    dedupe: Sequence[str] | None = None,
    bucket_col: str | Column | None = None,
    bucket_width: int | None = None,
    num_partitions: int | None = None,
    ranked: bool = False,
) -> DataFrame:
    """:func:`describe_rows` of ``df`` numbered per key in ``order``."""
    wins = _windowed(df, keys, order, window, dedupe, bucket_col, bucket_width, num_partitions)
    return describe_rows(wins, keys, fields, window, ranked=ranked)


def detect_anomalies(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str | Column] | str,
    fields: Sequence[str] = ("value",),
    window: int = 100,
    method: str = "default",
    *,
    lower: float | None = None,
    upper: float | None = None,
    dedupe: Sequence[str] | None = None,
    bucket_col: str | Column | None = None,
    bucket_width: int | None = None,
    num_partitions: int | None = None,
    keep_stats: bool = False,
    ranked: bool = False,
) -> DataFrame:
    """Score every reading of every full count window by ``method``.

    N readings in, N readings out, per full window: keys, ``window_id``,
    ``idx`` (place in the window), ``pos``, the ``fields`` unchanged and
    ``anomaly_score``.  Nothing is filtered by score; partial tails are
    withheld.  ``keep_stats`` also returns ``q1``, ``q3`` and ``iqr``;
    ``ranked`` and ``num_partitions`` are passed to :func:`window_rows`.
    """
    check_method(method)
    _multipliers(method, lower, upper)
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    flat = window_rows(
        df, keys, order, fields, window, dedupe=dedupe, bucket_col=bucket_col, bucket_width=bucket_width,
        num_partitions=num_partitions, ranked=ranked,
    )
    flat = flat.withColumn("anomaly_score", score(method, lower=lower, upper=upper))
    if not keep_stats:
        flat = flat.drop("q1", "q3", "iqr")
    return flat
