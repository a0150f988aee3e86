"""Count windows: full-window records, flattening and withheld tails.

A window record holds its readings as ``array<struct<pos, ...>>`` sorted by
``pos``, so arrival order survives the shuffle.  Only windows that reached
the full count are kept: each key's last partial window is withheld, even
at the end of the input, exactly as a purging count trigger behaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.operators.sequence import check_window


def collect_windows(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    window: int,
    *,
    pos_col: str = "pos",
    window_col: str = "window_id",
    complete_only: bool = True,
) -> DataFrame:
    """One row per (keys, window) with ``readings``: the window's rows in arrival order.

    Each group holds at most ``window`` rows, so the aggregation is bounded
    per group regardless of how large a key is.
    """
    check_window(window)
    payload = F.struct(F.col(pos_col).alias("pos"), *[F.col(f) for f in fields if f != pos_col])
    out = df.groupBy(*keys, window_col).agg(F.sort_array(F.collect_list(payload)).alias("readings"))
    if complete_only:
        out = out.where(F.size("readings") == F.lit(window))
    return out


def complete_rows(df: DataFrame, keys: Sequence[str], window: int, *, window_col: str = "window_id") -> DataFrame:
    """Rows of full windows only, without collecting any window.

    A key's window is full when it lies below the key's reading count
    divided by ``window``; the counts are one row per key from a partial
    aggregation, joined back by key.
    """
    check_window(window)
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    full = df.join(totals, on=list(keys)).where(
        F.col(window_col) < F.floor(F.col("_key_rows") / F.lit(window))
    )
    return full.drop("_key_rows")


def flatten_windows(windows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unfold window records back into one row per reading, with the index in the window."""
    cols = list(dict.fromkeys(list(keep)))
    return windows.select(*cols, F.posexplode("readings").alias("idx", "r")).select(*cols, "idx", "r.*")


def pending_tails(numbered: DataFrame, keys: Sequence[str], order_col: str, window: int, pos_col: str = "pos") -> DataFrame:
    """Per key: readings counted, emitted in full windows, and the open tail still pending."""
    check_window(window)
    m = F.count(F.lit(1))
    totals = numbered.groupBy(*keys).agg(m.alias("n_readings"))
    totals = totals.withColumn("next_window_id", F.floor(F.col("n_readings") / F.lit(window)).cast("bigint"))
    totals = totals.withColumn("emitted", (F.col("next_window_id") * F.lit(window)).cast("bigint"))
    totals = totals.withColumn("pending", F.col("n_readings") - F.col("emitted"))
    # The first pending reading sits in the last window; a join on (key,
    # window) picks it without ordering a whole key.
    firsts = (
        numbered.where(F.pmod(F.col(pos_col), F.lit(window)) == 0)
        .select(*keys, (F.col(pos_col) / F.lit(window)).cast("bigint").alias("next_window_id"),
                F.col(order_col).alias("first_pending_seq"))
    )
    return totals.join(firsts, on=list(keys) + ["next_window_id"], how="left").select(
        *keys, "n_readings", "emitted", "pending", "first_pending_seq", "next_window_id"
    )
