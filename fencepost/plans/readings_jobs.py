"""Jobs over the collector reading log (table ``readings``).

Every function takes a session and the folder holding the tables and
returns a DataFrame; window size defaults to 100 readings per sensor.
Readings are one per distinct ``seq``; null values take no place; windows
follow arrival order (``seq``), never device time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.functions.numbers import java_double_text
from fencepost.functions.timestamps import epoch_millis as epoch_millis_col
from fencepost.functions.timestamps import utc_day
from fencepost.operators import points as P
from fencepost.operators.health import value_key
from fencepost.operators.scoring import describe_rows, score
from fencepost.operators.sequence import DEFAULT_BUCKET_WIDTH, assign_windows, number_series, partitions_for
from fencepost.operators.windows import complete_rows, pending_tails as tails
from fencepost.plans.sinks import write_line_protocol
from fencepost.session import work_dir
from fencepost.sources.readings import (
    numbered_readings,
    reading_window_rows,
    reading_window_stats,
    reading_windows,
    score_readings,
)
from fencepost.sources.tables import read_table

N = 100


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "readings")


def sequence_by_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's 0-based place in its sensor's series, by ascending seq."""
    return numbered_readings(_readings(spark, tables)).select("seq", "sensor_id", "pos")


def count_windows(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Consecutive blocks of ``window`` readings per sensor; the last may be partial."""
    return numbered_readings(_readings(spark, tables), window).select("seq", "sensor_id", "pos", "window_id")


def complete_windows(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Readings of full windows only; each sensor's open tail is withheld."""
    return reading_window_rows(_readings(spark, tables), window).select("seq", "sensor_id", "window_id")


def _window_records(windows: DataFrame) -> DataFrame:
    return windows.select(
        "sensor_id", "window_id",
        F.col("readings")[0]["seq"].alias("first_seq"),
        F.element_at("readings", -1)["seq"].alias("last_seq"),
        F.col("readings.seq").alias("seqs"),
        F.col("readings.ts").alias("ts_list"),
        F.col("readings.value").alias("values"),
    )


def collect_windows(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """One record per full window with its seqs, times and values in arrival order."""
    return _window_records(reading_windows(_readings(spark, tables), window))


def window_quartiles(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Exact Q1 and Q3 of every full window (Hyndman-Fan definition 6)."""
    return reading_window_stats(_readings(spark, tables), window).select("sensor_id", "window_id", "n_values", "q1", "q3")


def window_iqr(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Interquartile range of every full window."""
    return reading_window_stats(_readings(spark, tables), window).select("sensor_id", "window_id", "q1", "q3", "iqr")


def attach_window_stats(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Every reading of a full window with its own window's Q1, Q3 and IQR."""
    flat = reading_window_rows(_readings(spark, tables), window)
    return flat.select("seq", "sensor_id", "window_id", "value", "q1", "q3", "iqr")


def flatten_windows_job(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Window records unfolded back into one row per reading, with its index."""
    flat = reading_window_rows(_readings(spark, tables), window)
    return flat.select("seq", "sensor_id", "window_id", F.col("idx").cast("int"), "ts", "value")


def window_values_csv(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Each full window's values as one comma-joined line (Java number spelling)."""
    w = reading_windows(_readings(spark, tables), window)
    text = F.array_join(F.transform(F.col("readings.value"), java_double_text), ",")
    return w.select("sensor_id", "window_id", F.coalesce(text, F.lit("")).alias("values_csv"))


def pending_tails(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Per sensor: readings counted, emitted in full windows, and the open tail."""
    return tails(numbered_readings(_readings(spark, tables)), ["sensor_id"], "seq", window)


_SCORED = ["seq", "sensor_id", "window_id", "ts", "value", "anomaly_score"]


def score_iqr_bands(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Default method: raw value banded at 1.5 and 3 times the window IQR."""
    return score_readings(_readings(spark, tables), window, "default").select(*_SCORED)


def score_tukey(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Tukey's fences: 0 low outlier, 0.5 normal, 1 high outlier, -1 unscorable."""
    return score_readings(_readings(spark, tables), window, "tukey").select(*_SCORED)


def score_tukey_far_out(spark: SparkSession, tables: str, window: int = N, k: float = 3.0) -> DataFrame:
    """Tukey scoring with far-out fences at ``k`` IQRs on both sides."""
    s = score_readings(_readings(spark, tables), window, "tukey", lower=k, upper=k)
    return s.select("seq", "sensor_id", "window_id", "value", "anomaly_score")


def _both(spark: SparkSession, tables: str, window: int) -> DataFrame:
    flat = reading_window_rows(_readings(spark, tables), window)
    return flat.withColumn("score_default", score("default")).withColumn("score_tukey", score("tukey"))


def score_both_methods(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Both methods side by side on the same windows."""
    return _both(spark, tables, window).select(
        "seq", "sensor_id", "window_id", "value", "q1", "q3", "iqr", "score_default", "score_tukey"
    )


def method_disagreement(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Per sensor, how often each (default, tukey) score pair occurs."""
    both = _both(spark, tables, window)
    return both.groupBy("sensor_id", "score_default", "score_tukey").agg(F.count(F.lit(1)).alias("n"))


def _score_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    s = F.col("anomaly_score")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(s == 0.0).alias("n_low"),
        F.count_if(s == 0.5).alias("n_normal"),
        F.count_if(s == 1.0).alias("n_high"),
        F.count_if(s == -1.0).alias("n_unscorable"),
    )


def anomaly_counts_per_sensor(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Per sensor: low, normal, high and unscorable counts under Tukey's method."""
    c = _score_counts(score_readings(_readings(spark, tables), window, "tukey"), ["sensor_id"])
    return c.select(
        "sensor_id", (F.col("n_scored") / F.lit(window)).cast("bigint").alias("n_windows"),
        "n_scored", "n_low", "n_normal", "n_high", "n_unscorable",
    )


def daily_anomaly_share(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Share of high outliers per sensor and UTC day of measurement."""
    s = score_readings(_readings(spark, tables), window, "tukey").withColumn("day", utc_day(F.col("ts")))
    out = s.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("anomaly_score") == 1.0).alias("n_high"),
        F.count_if(F.col("anomaly_score") == -1.0).alias("n_unscorable"),
    )
    denom = F.col("n") - F.col("n_unscorable")
    return out.withColumn("share_high", F.when(denom > 0, F.col("n_high") / denom))


def degenerate_windows(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Full windows whose IQR is zero, NaN or infinite."""
    w = reading_window_stats(_readings(spark, tables), window)
    iqr = F.col("iqr")
    kind = (
        F.when(F.isnan(iqr), F.lit("nan"))
        .when(F.abs(iqr) == F.lit(float("inf")), F.lit("infinite"))
        .when(iqr == 0, F.lit("zero"))
    )
    return w.select("sensor_id", "window_id", "n_values", "q1", "q3", "iqr", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


def _points(spark: SparkSession, tables: str, window: int, method: str) -> DataFrame:
    s = score_readings(_readings(spark, tables), window, method)
    return P.to_points(s, "sensor_id", epoch_millis_col(F.col("ts")), keep=("seq", "sensor_id", "window_id"))


def to_points(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Tukey-scored readings shaped as points (NaN values kept at this stage)."""
    return _points(spark, tables, window, "tukey").select(
        "seq", "measurement", "sensor_tag", "score_tag", "value", "time_ms"
    )


def epoch_millis(spark: SparkSession, tables: str) -> DataFrame:
    """Reading timestamps as epoch milliseconds, rounded down, zone-independent."""
    r = _readings(spark, tables).select("seq", "ts").dropDuplicates(["seq"])
    return r.withColumn("time_ms", epoch_millis_col(F.col("ts")))


def unwritable_points(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Per sensor, scored readings whose value line protocol cannot carry."""
    s = score_readings(_readings(spark, tables), window, "tukey")
    v = F.col("value")
    out = s.groupBy("sensor_id").agg(
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(v == F.lit(float("inf"))).alias("n_pos_inf"),
        F.count_if(v == F.lit(float("-inf"))).alias("n_neg_inf"),
    )
    return out.where((F.col("n_nan") + F.col("n_pos_inf") + F.col("n_neg_inf")) > 0)


def window_time_spans(spark: SparkSession, tables: str, window: int = N, *, gathered: bool = True) -> DataFrame:
    """Device-time span of each full count window, and how often time steps back.

    Windows are read from their gathered records. With ``gathered=False``,
    for windows too large to hold in one record, they are aggregated without
    gathering, each reading joined by equi-join to the one before it.
    """
    if not gathered:
        return _window_time_spans_by_rows(_readings(spark, tables), window)
    w = reading_windows(_readings(spark, tables), window)
    ts = F.col("readings.ts")
    steps = F.zip_with(F.slice(ts, 2, window), F.slice(ts, 1, window - 1), lambda cur, prev: (cur < prev).cast("int"))
    return w.select(
        "sensor_id", "window_id",
        F.col("readings")[0]["ts"].alias("first_ts"),
        F.element_at("readings", -1)["ts"].alias("last_ts"),
        F.array_min(ts).alias("min_ts"),
        F.array_max(ts).alias("max_ts"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda a, x: a + x), F.lit(0)).alias("n_backward"),
        F.size(F.array_distinct(ts)).alias("n_distinct_ts"),
    )


def _window_time_spans_by_rows(readings: DataFrame, window: int) -> DataFrame:
    full = complete_rows(numbered_readings(readings, window), ["sensor_id"], window).select(
        "sensor_id", "window_id", "pos", "ts"
    )
    before = full.select("sensor_id", "window_id", (F.col("pos") + 1).alias("pos"), F.col("ts").alias("_prev_ts"))
    steps = full.join(before, on=["sensor_id", "window_id", "pos"], how="left")
    return steps.groupBy("sensor_id", "window_id").agg(
        F.min_by("ts", "pos").alias("first_ts"),
        F.max_by("ts", "pos").alias("last_ts"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count_if(F.col("ts") < F.col("_prev_ts")).cast("int").alias("n_backward"),
        F.count_distinct("ts").cast("int").alias("n_distinct_ts"),
    )


def window_quartile_drift(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Change of each sensor's quartiles from one full window to the next.

    The previous window is found by an equi-join on (sensor, window_id - 1),
    so no sensor's windows are ever sorted in one task.
    """
    w = reading_window_stats(_readings(spark, tables), window).select("sensor_id", "window_id", "q1", "q3")
    prev = w.select(
        "sensor_id", (F.col("window_id") + 1).alias("window_id"),
        F.col("q1").alias("prev_q1"), F.col("q3").alias("prev_q3"),
    )
    out = w.join(prev, on=["sensor_id", "window_id"], how="left")
    return out.select(
        "sensor_id", "window_id", "q1", "q3", "prev_q1", "prev_q3",
        (F.col("q1") - F.col("prev_q1")).alias("d_q1"), (F.col("q3") - F.col("prev_q3")).alias("d_q3"),
    )


def resend_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Readings sent again under new seqs: same sensor, time and value."""
    r = _readings(spark, tables).where(F.col("value").isNotNull()).select("seq", "sensor_id", "ts", "value")
    # Grouping on a double normalises NaN and -0.0, so NaN meets NaN and
    # -0.0 meets 0.0.
    out = r.groupBy("sensor_id", "ts", "value").agg(
        F.count_distinct("seq").alias("n_copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return out.where(F.col("n_copies") >= 2)


def late_readings(spark: SparkSession, tables: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per sensor, readings that arrived after a reading with a later device time.

    The running maximum of ``ts`` over earlier seqs is computed in two
    phases, as the numbering is: the largest ``ts`` per (sensor, seq bucket),
    a prefix maximum over the small bucket table, then a running maximum
    within each bucket.  No task ever holds a whole sensor.
    """
    r = _readings(spark, tables).select("seq", "sensor_id", "ts").dropDuplicates(["seq"])
    r = r.withColumn("_b", F.floor(F.col("seq") / F.lit(bucket_width)).cast("bigint"))
    r = r.repartition("sensor_id", "_b")
    per_bucket = r.groupBy("sensor_id", "_b").agg(F.max("ts").alias("_bmax"))
    before = Window.partitionBy("sensor_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("sensor_id", "_b", F.max("_bmax").over(before).alias("_prior"))
    within = Window.partitionBy("sensor_id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    j = r.join(offsets, on=["sensor_id", "_b"])
    j = j.withColumn("_m", F.greatest(F.max("ts").over(within), F.col("_prior")))
    lag = (F.unix_micros(F.col("_m")) - F.unix_micros(F.col("ts"))) / F.lit(1e6)
    late = F.col("ts") < F.col("_m")
    return j.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, lag)).alias("max_lag_seconds"),
    )


def series_inventory(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """One health row per sensor: volumes, missing and non-finite values, time range, full windows.

    Rows are first reduced per (sensor, seq) – spreading even a huge sensor
    over many tasks – and then per sensor with partial aggregation.
    """
    raw = _readings(spark, tables)
    per_seq = raw.groupBy("sensor_id", "seq").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("ts").alias("ts"), F.first("value").alias("value")
    )
    v = F.col("value")
    per = per_seq.groupBy("sensor_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(F.abs(v) == F.lit(float("inf"))).alias("n_infinite"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
    )
    full = F.floor((F.col("n_readings") - F.col("n_null")) / F.lit(window)).cast("bigint")
    return per.select(
        "sensor_id", "n_rows", "n_readings", "n_null", "n_nan", "n_infinite", "first_seq", "last_seq",
        "min_ts", "max_ts", full.alias("n_full_windows"),
    )


def approx_sensor_quartiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of each sensor's whole history (bounded rank error).

    ``percentile_approx`` merges per-partition sketches, so a sensor's values
    are never gathered in one place; its rank error is about ``1/accuracy``.
    """
    r = _readings(spark, tables).dropDuplicates(["seq"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("sensor_id", "n", F.col("_q")[0].alias("approx_q1"), F.col("_q")[1].alias("approx_median"),
                      F.col("_q")[2].alias("approx_q3"))


def approx_daily_quartiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily quartiles per sensor over device time."""
    r = _readings(spark, tables).dropDuplicates(["seq"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    r = r.withColumn("day", utc_day(F.col("ts")))
    q = F.percentile_approx("value", [0.25, 0.75], accuracy)
    out = r.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("sensor_id", "day", "n", F.col("_q")[0].alias("approx_q1"), F.col("_q")[1].alias("approx_q3"))


def top_anomalous_sensors(spark: SparkSession, tables: str, window: int = N, top: int = 10) -> DataFrame:
    """The ``top`` sensors by share of high outliers under Tukey's method (a top-k report)."""
    c = _score_counts(score_readings(_readings(spark, tables), window, "tukey"), ["sensor_id"])
    c = c.withColumn("share_high", F.col("n_high") / F.col("n_scored"))
    # One row per sensor; the ranking sorts that small per-sensor table.
    ranked = c.orderBy(F.desc("share_high"), F.desc("n_high"), F.asc("sensor_id")).limit(top)
    w = Window.orderBy(F.desc("share_high"), F.desc("n_high"), F.asc("sensor_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "sensor_id", "n_scored", "n_high",
                         "share_high")


def outlier_runs(spark: SparkSession, tables: str, window: int = N, min_length: int = 3) -> DataFrame:
    """Incidents: runs of at least ``min_length`` consecutive high outliers (Tukey), across windows.

    Scored readings are a prefix of each series, so consecutive scored
    readings have consecutive ``pos``.  The high outliers are numbered per
    sensor (skew-safe); ``pos - rank`` is then constant along a run, and a
    grouping on (sensor, that difference) yields one row per run with
    partial aggregation – no sensor is ever sorted in one task.
    """
    s = score_readings(_readings(spark, tables), window, "tukey")
    ones = s.where(F.col("anomaly_score") == 1.0).select("sensor_id", "pos", "seq", "ts", "value")
    ranked = number_series(ones, ["sensor_id"], ["pos"], pos_col="_rank")
    runs = ranked.groupBy("sensor_id", (F.col("pos") - F.col("_rank")).alias("_island")).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n"),
        F.min_by("ts", "pos").alias("first_ts"),
        F.max_by("ts", "pos").alias("last_ts"),
        F.max("value").alias("max_value"),
    )
    return runs.where(F.col("n") >= min_length).select(
        "sensor_id", "first_seq", "last_seq", "n", "first_ts", "last_ts", "max_value"
    )


def _store_points(spark: SparkSession, tables: str, window: int, method: str, name: str) -> tuple[DataFrame, str]:
    """Score, shape as points and store them as a table; returns the stored table and its folder."""
    dest = work_dir(spark, name)
    pts = _points(spark, tables, window, method)
    pts.write.mode("overwrite").parquet(f"{dest}/points")
    return spark.read.parquet(f"{dest}/points"), dest


def write_points(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Tukey-scored points written as gzip line protocol; the written lines by seq.

    The scored points are stored first, so the counts and the text are
    produced from a table rather than by re-running the scoring.
    """
    stored, dest = _store_points(spark, tables, window, "tukey", "write-points")
    write_line_protocol(stored, f"{dest}/lines")
    return P.with_lines(stored).select("seq", "line")


def readings_to_points_default(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Batch job over the reading log: default-method scores written as line protocol."""
    stored, dest = _store_points(spark, tables, window, "default", "readings-to-points")
    write_line_protocol(stored, f"{dest}/lines")
    return P.with_lines(stored).select("seq", "sensor_id", "window_id", "score_tag", "time_ms", "value", "line")


def stuck_sensor_runs(spark: SparkSession, tables: str, min_length: int = N) -> DataFrame:
    """Stuck channels: runs of at least ``min_length`` consecutive equal values in a sensor's series.

    A run long enough to fill a window gives that window an IQR of 0, so
    its scores say nothing; the error code -999 repeated shows up here too.
    Readings are one per seq, null values excluded, in arrival order; NaN
    equals NaN.  Runs are islands of equal value: each reading is numbered
    in its sensor's series and again within its (sensor, value) series, and
    the difference is constant along a run.  Both numberings are the
    skew-safe two-phase form, so a sensor stuck for days is never numbered
    in one task.
    """
    readings = _readings(spark, tables)
    numbered = numbered_readings(readings).select("sensor_id", "seq", "ts", "value", "pos")
    numbered = numbered.withColumn("_same", value_key(F.col("value")))
    by_value = number_series(
        numbered, ["sensor_id", "_same"], ["pos"], pos_col="_vpos", num_partitions=partitions_for(readings)
    )
    runs = by_value.groupBy("sensor_id", "_same", (F.col("pos") - F.col("_vpos")).alias("_island")).agg(
        F.first(F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))).alias("value"),
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("ts", "pos").alias("first_ts"),
        F.max_by("ts", "pos").alias("last_ts"),
    )
    return runs.where(F.col("n") >= min_length).select(
        "sensor_id", "value", "first_seq", "last_seq", "n", "first_ts", "last_ts"
    )


def device_clock_faults(
    spark: SparkSession, tables: str, tolerance_seconds: int = 60, max_delay_days: int = 365
) -> DataFrame:
    """Readings whose device clock is wrong, per sensor and kind of fault.

    The offset is device time minus receipt time.  ``ahead``: the device
    time is later than the receipt by more than ``tolerance_seconds``,
    which no true reading can be.  ``reset``: the device time lies more than
    ``max_delay_days`` before the receipt, further back than any late
    delivery, as when a clock restarts from the epoch.  Both distort views
    by device time (daily shares, window time spans) but not count windows,
    which follow arrival order.  Only the faulty rows are de-duplicated by
    seq and grouped, with partial aggregation, so a hot sensor costs nothing
    extra.
    """
    r = _readings(spark, tables).select("seq", "sensor_id", "ts", "received_at")
    offset = F.unix_micros("ts") - F.unix_micros("received_at")
    fault = F.when(offset > F.lit(tolerance_seconds * 1_000_000), F.lit("ahead")).when(
        offset < F.lit(-max_delay_days * 86_400_000_000), F.lit("reset")
    )
    faulty = r.select("seq", "sensor_id", fault.alias("fault"), offset.alias("_offset")).where(F.col("fault").isNotNull())
    # A reading landed twice (equal in every column) is one reading.
    faulty = faulty.distinct()
    return faulty.groupBy("sensor_id", "fault").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (F.min("_offset") / F.lit(1e6)).alias("min_offset_seconds"),
        (F.max("_offset") / F.lit(1e6)).alias("max_offset_seconds"),
    )


WINDOW_GRID = (25, 50, 100, 200, 400)


def window_size_scores(spark: SparkSession, tables: str, windows: tuple[int, ...] = WINDOW_GRID) -> DataFrame:
    """Per sensor, score counts under each window size of a grid and each method, to choose N per sensor.

    Small windows react to short bursts and withhold short tails; large
    windows smooth the quartiles but leave short series unscored.  Sensors
    without a full window at a size have no row for it.  The numbering does
    not depend on the size: it is planned once and its exchange reused by
    every size; each size is cut and described once, and both methods are
    counted in one aggregation.
    """
    numbered = numbered_readings(_readings(spark, tables))
    parts = []
    for window in sorted(set(windows)):
        flat = describe_rows(assign_windows(numbered, window), ["sensor_id"], ["seq", "value"], window)
        aggs = [F.count(F.lit(1)).alias("n_scored")]
        for method in ("default", "tukey"):
            s = score(method)
            for name, v in (("low", 0.0), ("normal", 0.5), ("high", 1.0), ("unscorable", -1.0)):
                aggs.append(F.count_if(s == v).alias(f"{method}_{name}"))
        per = flat.groupBy("sensor_id").agg(*aggs)
        by_method = F.explode(F.array(*[
            F.struct(F.lit(m).alias("method"), *[F.col(f"{m}_{n}").alias(f"n_{n}") for n in ("low", "normal", "high", "unscorable")])
            for m in ("default", "tukey")
        ]))
        parts.append(per.select("sensor_id", F.lit(window).alias("window"), "n_scored", by_method.alias("m")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("sensor_id", "window", "m.method", "n_scored", "m.n_low", "m.n_normal", "m.n_high", "m.n_unscorable")


def fence_calibration(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """Per sensor, Tukey multipliers that leave at most 50, 10 and 1 in 1,000 readings outside the fences.

    A reading's distance is the multiplier at which it comes to lie on a fence. Equal distances are counted
    first; how many lie further out is summed over ranges of distances and then within each range, so
    the exact limits are found without sorting a sensor's readings in one task.
    """
    flat = reading_window_rows(_readings(spark, tables), window)
    value, q1, q3, iqr = (F.col(c) for c in ("value", "q1", "q3", "iqr"))
    finite = lambda c: ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    flat = flat.where(finite(value) & finite(iqr) & (iqr != 0))
    distance = F.greatest((value - q3) / iqr, (q1 - value) / iqr)
    # no distance is below -0.5
    span = F.floor(F.least(F.log2(F.col("distance") + 2), F.lit(1100.0)) * 4096).cast("int")
    counted = flat.groupBy("sensor_id", distance.alias("distance")).agg(F.count(F.lit(1)).alias("n_equal"))
    counted = counted.withColumn("span", span)
    further = lambda *keys: Window.partitionBy("sensor_id", *keys[:-1]).orderBy(F.desc(keys[-1])).rowsBetween(Window.unboundedPreceding, -1)
    spans = counted.groupBy("sensor_id", "span").agg(F.sum("n_equal").alias("_n"))
    spans = spans.select(
        "sensor_id", "span", F.coalesce(F.sum("_n").over(further("span")), F.lit(0)).alias("_beyond"),
        F.sum("_n").over(Window.partitionBy("sensor_id")).alias("n"),
    )
    within = F.coalesce(F.sum("n_equal").over(further("span", "distance")), F.lit(0))
    placed = counted.join(spans, ["sensor_id", "span"]).withColumn("outside", F.col("_beyond") + within)
    limit = lambda share: F.min(F.when(F.col("outside") * 1000 <= F.col("n") * share, F.col("distance"))).alias(f"k_{share}")
    return placed.groupBy("sensor_id").agg(F.max("n").alias("n"), limit(50), limit(10), limit(1))


def method_switch_changes(spark: SparkSession, tables: str, window: int = N) -> DataFrame:
    """What to delete from and write to a store filled by the default method, to make it one of Tukey's method.

    The score is part of a point's identity, so writing new scores alone would leave the old points behind.
    The points to write are also written as line protocol, those to delete as a table.
    """
    flat = reading_window_rows(_readings(spark, tables), window).where(P.is_writable(F.col("value")))
    old, new = P.score_tag(score("default")), P.score_tag(score("tukey"))
    seq = F.col("seq")
    entry = lambda tag, old_seq, new_seq: F.struct(tag.alias("score_tag"), old_seq.cast("bigint").alias("old_seq"), new_seq.cast("bigint").alias("new_seq"))
    none = F.lit(None)
    entries = F.when(old == new, F.array(entry(old, seq, seq))).otherwise(F.array(entry(old, seq, none), entry(new, none, seq)))
    points = flat.select(F.col("sensor_id").cast("string").alias("sensor_tag"), epoch_millis_col(F.col("ts")).alias("time_ms"), "value", F.explode(entries).alias("e"))
    stores = points.groupBy("sensor_tag", "e.score_tag", "time_ms").agg(
        F.max_by("value", "e.old_seq").alias("old"), F.max_by("value", "e.new_seq").alias("value")
    )
    action = F.when(F.col("value").isNull(), "delete").when(F.col("old").isNull() | (F.col("old") != F.col("value")), "write")
    changes = stores.select("sensor_tag", "score_tag", "time_ms", action.alias("action"), "value").where("action is not null")
    dest = work_dir(spark, "method-switch")
    changes.write.parquet(f"{dest}/changes")
    stored = spark.read.parquet(f"{dest}/changes")
    stored.where("action = 'delete'").write.parquet(f"{dest}/deletes")
    written = stored.where("action = 'write'").withColumn("measurement", F.lit(P.MEASUREMENT))
    write_line_protocol(written, f"{dest}/lines")
    return stored
