"""Joining each row with the one nearest to it in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_nearest(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance_seconds: int, block_seconds: int = 3600
) -> DataFrame:
    """Rows of ``left`` with the ``value`` of the nearest row of ``right`` as ``near_value``.

    Rows meet if equal in ``keys``, with ``ts`` at most ``tolerance_seconds`` apart; of two equally near rows the
    earlier one counts. Rows of ``left`` without a partner are left out. ``right`` must hold one row per keys
    and ``ts``. Both sides are laid in one order of time per key and block of time, so no pairs are formed
    but the nearest; rows of ``right`` near the edge of a block are copied into the next.
    """
    width, reach = block_seconds * 1_000_000, tolerance_seconds * 1_000_000
    at = F.unix_micros("ts")
    block = lambda moment: F.floor(moment / F.lit(width)).cast("bigint")
    fields = [c for c in left.columns if c not in keys]
    held = left.select(*keys, block(at).alias("_block"), at.alias("_at"), F.struct(*fields).alias("_left"))
    found = right.select(
        *keys, F.explode(F.sequence(block(at - reach), block(at + reach))).alias("_block"), at.alias("_at"),
        F.struct(at.alias("at"), "value").alias("_right"),
    )
    rows = held.unionByName(found, allowMissingColumns=True)
    of_left = F.col("_left").isNotNull()
    block_keys = Window.partitionBy(*keys, "_block")
    last = lambda *order: F.last("_right", ignorenulls=True).over(
        block_keys.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_before", last("_at", of_left)).withColumn("_after", last(F.desc("_at"), of_left))
    before, after = F.col("_at") - F.col("_before.at"), F.col("_after.at") - F.col("_at")
    earlier = before.isNotNull() & (after.isNull() | (before <= after))
    near = F.when(earlier, F.col("_before")).otherwise(F.col("_after"))
    rows = rows.where(of_left & (F.least(before, after) <= reach))
    return rows.select(*keys, "_left.*", near["value"].alias("near_value"))
