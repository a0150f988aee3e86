"""Jobs over job submissions (table ``detector_runs``).

:func:`validate_run_options` applies the option checks of
:mod:`fencepost.plans.options` to every submission.
:func:`sweep_run_configs` runs each distinct accepted (window, method)
configuration over the reading log once and reports its score counts for
every submission that asked for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.operators.scoring import METHODS, score
from fencepost.operators.sequence import partitions_for
from fencepost.operators.stats import ranked_window_stats
from fencepost.plans.options import validate_options
from fencepost.session import checkpoint_base
from fencepost.sources.readings import numbered_readings
from fencepost.sources.tables import read_table


def validate_run_options(spark: SparkSession, tables: str) -> DataFrame:
    """Each submission's effective window and method, or the reason it was refused."""
    return validate_options(read_table(spark, tables, "detector_runs"))


def sweep_run_configs(spark: SparkSession, tables: str) -> DataFrame:
    """Score counts over the reading log for every accepted submission.

    The submissions table holds job requests, not data, and is small and
    fixed in size, so its distinct window sizes are collected to build the
    plan.  Numbering does not depend on the window size.  Each numbered reading
    is taken once per size, with the size as part of its window's key, so that
    all windows are described in one pass, and both methods are counted in one
    aggregation.  Sizes come from the submissions and may be of any length,
    so values are ranked in pieces and no window is gathered.
    """
    runs = validate_options(read_table(spark, tables, "detector_runs")).where(F.col("accepted"))
    sizes = sorted(r["window"] for r in runs.select("window").distinct().collect())
    checkpoint_base(spark)
    numbered = numbered_readings(read_table(spark, tables, "readings"), total_col="length")
    numbered = numbered.select("sensor_id", "pos", "value", "length").checkpoint()
    rows = numbered.withColumn("window", F.explode(F.lit(sizes).cast("array<int>")))
    rows = rows.withColumn("window_id", F.floor(F.col("pos") / F.col("window")))
    # Windows that the series fills.
    rows = rows.where(F.col("window_id") < F.floor(F.col("length") / F.col("window"))).drop("length")
    keys = ["window", "sensor_id", "window_id"]
    parts = partitions_for(rows)
    dealt = rows.repartition(parts, *keys) if parts else rows
    described = dealt.join(ranked_window_stats(rows, keys[:2], num_partitions=parts), keys)
    counts = []
    for method in METHODS:
        s = score(method)
        counts.append(F.struct(
            F.lit(method).alias("method"), F.count(F.lit(1)).alias("n_scored"), F.count_if(s == 0.0).alias("n_low"),
            F.count_if(s == 0.5).alias("n_normal"), F.count_if(s == 1.0).alias("n_high"), F.count_if(s == -1.0).alias("n_unscorable"),
        ))
    summary = described.groupBy("window").agg(F.array(*counts).alias("methods")).select("window", F.inline("methods"))
    # One summary row per configuration: a side of known, tiny size.
    out = runs.join(F.broadcast(summary), on=["window", "method"])
    return out.select("run_id", "window", "method", "n_scored", "n_low", "n_normal", "n_high", "n_unscorable")
