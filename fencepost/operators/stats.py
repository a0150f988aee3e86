"""Exact window quartiles by Hyndman and Fan's definition 6.

With the window's non-NaN values sorted as ``x[1..n]``, ``h = p * (n + 1)``
and ``k = floor(h)``:

* ``n = 0``: NaN
* ``h < 1``: ``x[1]``
* ``h >= n``: ``x[n]``
* otherwise ``x[k] + (h - k) * (x[k+1] - x[k])``, in that order of operations.

This is the default estimator of the statistics library the original
detector used.  Spark's ``percentile`` and ``percentile_approx`` use other
definitions and would change scores, so the quartiles are computed from the
sorted window array with built-in array functions, once per window.
NaN readings, and readings without a value, fill a window slot but are
left out of the quartiles.

Windows too large to hold in one record take :func:`ranked_window_stats`,
which finds the same order statistics by ranking values in pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.operators.sequence import number_series
from fencepost.session import checkpoint_base


def finite_sorted(values: Column) -> Column:
    """Ascending values with NaN and nulls removed (infinities kept)."""
    return F.array_sort(F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x)))


def hf6_quantile(sorted_values: Column, p: float) -> Column:
    """Quantile ``p`` of an ascending, NaN-free ``array<double>`` (definition 6)."""
    n = F.size(sorted_values)
    h = F.lit(float(p)) * (n + F.lit(1)).cast("double")
    k = F.floor(h).cast("int")
    x_k = F.element_at(sorted_values, k)
    x_k1 = F.element_at(sorted_values, k + 1)
    return (
        F.when(n == 0, F.lit(float("nan")))
        .when(h < 1, F.element_at(sorted_values, 1))
        .when(h >= n, F.element_at(sorted_values, n))
        .otherwise(x_k + (h - k) * (x_k1 - x_k))
    )


def with_window_stats(windows: DataFrame, values: Column | None = None) -> DataFrame:
    """Add ``n_values``, ``q1``, ``q3`` and ``iqr`` to window records.

    ``values`` defaults to the ``value`` field of the ``readings`` array.
    """
    if values is None:
        values = F.col("readings.value")
    s = "_sorted_values"
    out = windows.withColumn(s, finite_sorted(values))
    out = out.withColumn("n_values", F.size(s)).withColumn("q1", hf6_quantile(F.col(s), 0.25)).withColumn(
        "q3", hf6_quantile(F.col(s), 0.75)
    )
    return out.withColumn("iqr", F.col("q3") - F.col("q1")).drop(s)


def _hf6_bounds(n: Column, p: float) -> tuple[Column, Column, Column, Column]:
    """(h, k, lo, hi): definition 6's position and the 1-based ranks it reads."""
    h = F.lit(float(p)) * (n + F.lit(1)).cast("double")
    k = F.floor(h).cast("bigint")
    lo = F.when(h < 1, F.lit(1)).when(h >= n, n).otherwise(k).cast("bigint")
    hi = F.when(h < 1, F.lit(1)).when(h >= n, n).otherwise(k + 1).cast("bigint")
    return h, k, lo, hi


def ranked_window_stats(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    window_col: str = "window_id",
    value_col: str = "value",
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """``n_values``, ``q1``, ``q3`` and ``iqr`` per window, never holding a window in one task.

    ``rows`` holds one row per reading of the windows to describe, with a
    ``pos_col`` unique within its key.  The non-NaN, non-null values are range
    partitioned on (window, value, pos), so even one huge window of equal
    values is cut into pieces of bounded size, and the pieces are stored
    (cutting the lineage).  Each value's exact rank in its window is then
    the two-phase numbering with the piece as its bucket, which gives the
    number of the window's values as well.  Only the at most four ranks that
    definition 6 reads per window are kept, so no window is gathered.
    ``num_partitions`` is the number of pieces, for large tables.
    """
    wkeys = list(keys) + [window_col]
    checkpoint_base(rows.sparkSession)
    vals = rows.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col))).select(
        *wkeys, F.col(pos_col).alias("_p"), F.col(value_col).alias("_v")
    )
    by = [*wkeys, "_v", "_p"]
    pieces = vals.repartitionByRange(num_partitions, *by) if num_partitions else vals.repartitionByRange(*by)
    pieces = pieces.withColumn("_piece", F.spark_partition_id()).checkpoint()
    ranked = number_series(
        pieces, wkeys, ["_v", "_p"], bucket_col="_piece", bucket_width=1, pos_col="_rank", total_col="n_values",
        num_partitions=num_partitions,
    )
    n = F.col("n_values")
    bounds = [_hf6_bounds(n, p) for p in (0.25, 0.75)]
    picks = ranked.where((F.col("_rank") + 1).isin(*[b for _, _, lo, hi in bounds for b in (lo, hi)]))
    at = picks.groupBy(*wkeys).agg(
        F.max("n_values").alias("n_values"), F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at")
    )
    out = rows.select(*wkeys).distinct().join(at, on=wkeys, how="left")
    out = out.withColumn("n_values", F.coalesce(n, F.lit(0)).cast("int"))

    def x(rank: Column) -> Column:
        return F.element_at(F.col("_at"), rank - 1)

    quartiles = []
    for h, k, _, _ in bounds:
        quartiles.append(
            F.when(n == 0, F.lit(float("nan")))
            .when(h < 1, x(F.lit(1).cast("bigint")))
            .when(h >= n, x(n.cast("bigint")))
            .otherwise(x(k) + (h - k) * (x(k + 1) - x(k)))
        )
    out = out.select(*wkeys, "n_values", quartiles[0].alias("q1"), quartiles[1].alias("q3"))
    return out.withColumn("iqr", F.col("q3") - F.col("q1"))
