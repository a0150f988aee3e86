"""Count windows on a stream, numbered in parallel within each micro-batch.

Numbering a key's part of a micro-batch in one call would put a sensor (or
event type) that carries a large share of the stream on one core.  Here the
per-key state lives in a table inside the stream's checkpoint folder, with
the window size it was started with:

* per key, the next window id and the arrival key of the last reading taken;
* each key's open tail, at most N - 1 readings.

Each micro-batch drops readings without a value and repeated readings, puts
the pending tail in front, numbers every key's readings with the two-phase
numbering (a hot key spreads over buckets), emits every full block of N as a
window record and keeps the rest as the new tail.  Readings at or before the
key's last taken arrival key come too late for their window, or are a second
delivery; they are set aside under ``_late`` in the output folder.

The table is split into buckets of keys, of which a micro-batch replaces only those it brings
readings for (:mod:`fencepost.streaming.keyed_state`).  The state doesn't grow with the number of
batches, and a replayed batch writes the same data again and nothing twice.  Resuming with another
window size is refused.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fencepost.functions.timestamps import epoch_millis
from fencepost.operators import points as P
from fencepost.operators.scoring import check_method, describe_rows, describe_windows, score
from fencepost.operators.sequence import check_window, number_series
from fencepost.operators.windows import collect_windows
from fencepost.plans.sinks import write_line_protocol
from fencepost.sources.tables import READINGS_SCHEMA
from fencepost.streaming.jobs import EVENT_ORDER, _batch_path, _start, read_parquet_stream
from fencepost.streaming.keyed_state import KeyedState


def state_templates(
    frame: DataFrame, key: str = "sensor_id", order: Sequence[str] = ("seq",), payload: Sequence[str] = ("seq", "ts", "value")
) -> tuple[DataFrame, DataFrame]:
    """Empty (sensors, pending) state frames with the schemas that ``frame``'s columns give."""
    payload = _payload(order, payload)
    sensors = frame.select(
        F.col(key), F.lit(0).cast("bigint").alias("next_window_id"), F.struct(*order).alias("last_key")
    ).limit(0)
    return sensors, frame.select(key, *payload).limit(0)


def _payload(order: Sequence[str], payload: Sequence[str], value: str = "value") -> list[str]:
    return list(dict.fromkeys(list(order) + list(payload) + [value]))


def _check_window_size(spark: SparkSession, checkpoint: str, window: int) -> None:
    """Record the window size in the checkpoint on first use; refuse to resume with another."""
    marker = f"{checkpoint.rstrip('/')}/window_state/size"
    try:
        held = spark.read.parquet(marker).first()["window"]
    except AnalysisException:
        spark.range(1).select(F.lit(window).cast("bigint").alias("window")).write.mode("overwrite").parquet(marker)
        return
    if held != window:
        raise ValueError(f"window size mismatch: checkpoint holds windows of {held}, not {window}")


def window_batch(
    batch: DataFrame,
    sensors: DataFrame,
    pending: DataFrame,
    window: int,
    *,
    key: str = "sensor_id",
    order: Sequence[str] = ("seq",),
    payload: Sequence[str] = ("seq", "ts", "value"),
    value: str = "value",
    dedupe: Sequence[str] | None = ("seq",),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One micro-batch: (numbered rows, next sensors state, next pending) – see the module notes.

    ``order`` columns give arrival (nulls first), unique per reading after
    de-duplication on ``dedupe`` (all payload columns when ``None``); the
    arrival key is their struct.  The numbered rows carry ``pos`` within the
    key's tail plus batch, ``window_id`` and ``_done`` (part of a full window).
    """
    check_window(window)
    order = list(order)
    payload = _payload(order, payload, value)
    arrival = F.struct(*order)
    ident = list(dict.fromkeys(list(dedupe or payload) + order))
    fresh = _compared(batch, sensors, key, order, value, late=False).select(key, *payload)
    rows = pending.select(key, *payload).unionByName(fresh)
    sort = [F.col(c).asc_nulls_first() for c in order]
    numbered = number_series(rows, [key], sort, bucket_col=F.col(order[0]), dedupe=ident, total_col="_m")
    base = sensors.select(key, F.col("next_window_id").alias("_base"))
    numbered = numbered.join(base, key, "left").withColumn("_base", F.coalesce("_base", F.lit(0)).cast("bigint"))
    filled = F.floor(F.col("_m") / F.lit(window)).cast("bigint")
    numbered = numbered.withColumn("_done", F.col("pos") < filled * F.lit(window)).withColumn(
        "window_id", F.col("_base") + F.floor(F.col("pos") / F.lit(window)).cast("bigint")
    )
    taken = numbered.groupBy(key).agg(F.max(filled).alias("_filled"), F.max(arrival).alias("_top"))
    next_sensors = sensors.join(taken, key, "full").select(
        key,
        (F.coalesce("next_window_id", F.lit(0)) + F.coalesce("_filled", F.lit(0))).cast("bigint").alias("next_window_id"),
        F.greatest("last_key", "_top").alias("last_key"),
    )
    next_pending = numbered.where(~F.col("_done")).select(key, *payload)
    return numbered, next_sensors, next_pending


def _compared(batch: DataFrame, sensors: DataFrame, key: str, order: Sequence[str], value: str, late: bool) -> DataFrame:
    """Readings with a value that arrive after the last one taken of their key or, with ``late``, the others."""
    rows = batch.where(F.col(value).isNotNull()).join(sensors.select(key, "last_key"), key, "left")
    is_late = F.coalesce(F.struct(*order) <= F.col("last_key"), F.lit(False))
    return rows.where(is_late if late else ~is_late).drop("last_key")


def late_arrivals(
    batch: DataFrame, sensors: DataFrame, *, key: str = "sensor_id", order: Sequence[str] = ("seq",), value: str = "value"
) -> DataFrame:
    """Rows of a micro-batch that :func:`window_batch` leaves out: late ones and second deliveries."""
    return _compared(batch, sensors, key, order, value, late=True)


def read_late_arrivals(spark: SparkSession, dest: str) -> DataFrame:
    """All rows set aside by a stream that writes to ``dest``, with the ``batch_id`` that brought them."""
    return spark.read.parquet(f"{dest.rstrip('/')}/_late")


def window_records(numbered: DataFrame, window: int) -> DataFrame:
    """Window records of the full windows of :func:`window_batch` rows (one group holds N readings)."""
    w = collect_windows(numbered.where(F.col("_done")), ["sensor_id"], ["seq", "ts", "value"], window)
    return w.select(
        "sensor_id", "window_id",
        F.col("readings")[0]["seq"].alias("first_seq"), F.element_at("readings", -1)["seq"].alias("last_seq"),
        F.col("readings.seq").alias("seqs"), F.col("readings.ts").alias("ts_list"),
        F.col("readings.value").alias("values"),
    )


def _start_windows(
    stream: DataFrame, dest: str, checkpoint: str, window: int, emit: Callable[[DataFrame, int, KeyedState], None],
    trigger_once: bool, *, dedupe: Sequence[str] | None = ("seq",), key: str = "sensor_id", order: Sequence[str] = ("seq",),
    payload: Sequence[str] = ("seq", "ts", "value"),
) -> StreamingQuery:
    """Number every micro-batch of ``stream``, give the rows to ``emit`` and carry the state on."""
    check_window(window)
    checked: list = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # A size can only change when a query starts on an existing checkpoint,
        # so each started query checks once, on its first micro-batch.
        if not checked:
            _check_window_size(batch.sparkSession, checkpoint, window)
            checked.append(window)
        sensors, pending = state_templates(batch, key=key, order=order, payload=payload)
        # Only readings with a value take part in windows.
        taking = batch.where(F.col(key).isNotNull() & F.col("value").isNotNull())
        state = KeyedState(taking, f"{checkpoint.rstrip('/')}/window_state", batch_id, key)
        # One table for both, so that a bucket whose windows are all full still has rows.
        series = state.read("series", sensors.unionByName(pending, allowMissingColumns=True))
        sensors = series.where(F.col("next_window_id").isNotNull()).select(*sensors.columns)
        pending = series.where(F.col("next_window_id").isNull()).select(*pending.columns)
        numbered, next_sensors, next_pending = window_batch(
            batch, sensors, pending, window, key=key, order=order, payload=payload, dedupe=dedupe
        )
        # All outputs come from the same numbered rows: number them once.
        numbered = numbered.persist()
        try:
            emit(numbered, batch_id, state)
            late = late_arrivals(batch, sensors, key=key, order=order)
            late.write.mode("overwrite").parquet(_batch_path(f"{dest.rstrip('/')}/_late", batch_id))
            state.write("series", next_sensors.unionByName(next_pending, allowMissingColumns=True))
            state.close()
        finally:
            numbered.unpersist()

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger_once)


def start_parallel_reading_windows(
    spark: SparkSession, source: str, dest: str, checkpoint: str, window: int = 100, *,
    max_files_per_trigger: int = 1, trigger_once: bool = True,
) -> StreamingQuery:
    """Emit each sensor's window records as its readings arrive, numbering in parallel.

    Window records go to ``dest/batch_id=K``; read them with
    ``spark.read.parquet(dest)``.
    """

    def emit(numbered: DataFrame, batch_id: int, state: KeyedState) -> None:
        window_records(numbered, window).write.mode("overwrite").parquet(_batch_path(dest, batch_id))

    stream = read_parquet_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start_windows(stream, dest, checkpoint, window, emit, trigger_once)


def start_parallel_reading_points(
    spark: SparkSession, source: str, dest: str, checkpoint: str, window: int = 100, method: str = "default", *,
    max_files_per_trigger: int = 1, trigger_once: bool = True,
) -> StreamingQuery:
    """Score streamed readings as windows fill, numbering in parallel; write points and line protocol.

    ``dest/points/batch_id=K`` holds the written points of micro-batch K and
    ``dest/lines/batch_id=K`` their gzip line protocol.  Every output of a replayed batch is
    overwritten with the same data.
    """
    check_method(method)

    def emit(numbered: DataFrame, batch_id: int, state: KeyedState) -> None:
        full = numbered.where(F.col("_done")).drop("_done", "_m", "_base")
        scored = describe_rows(full, ["sensor_id"], ["seq", "ts", "value"], window)
        scored = scored.withColumn("anomaly_score", score(method))
        pts = P.to_points(scored, "sensor_id", epoch_millis(F.col("ts")), keep=("seq", "sensor_id", "window_id"))
        path = _batch_path(f"{dest}/points", batch_id)
        pts.write.mode("overwrite").parquet(path)
        write_line_protocol(numbered.sparkSession.read.parquet(path), _batch_path(f"{dest}/lines", batch_id))

    stream = read_parquet_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start_windows(stream, dest, checkpoint, window, emit, trigger_once)


#: Per sensor: its last full window, that window's quartiles, and how many later readings have arrived.
FENCES_SCHEMA = "sensor_id bigint, window_id bigint, q1 double, q3 double, tail bigint"


def start_arrival_scores(
    spark: SparkSession, source: str, dest: str, checkpoint: str, window: int = 100, method: str = "tukey", *,
    max_files_per_trigger: int = 1, trigger_once: bool = True,
) -> StreamingQuery:
    """Score each reading in the micro-batch that brings it, against its sensor's last full window before its own.

    Readings of a sensor's first window have nothing to be compared with and give no row.  Scores go to
    ``dest/batch_id=K``.  The last full window of every sensor is kept with the other state.
    """
    check_method(method)

    def emit(numbered: DataFrame, batch_id: int, state: KeyedState) -> None:
        last = state.read("fences", numbered.sparkSession.createDataFrame([], FENCES_SCHEMA))
        full = numbered.where(F.col("_done")).select("sensor_id", "window_id", "pos", "value")
        known = describe_windows(full, ["sensor_id"], window).select("sensor_id", "window_id", "q1", "q3")
        known = known.unionByName(last.drop("tail"))
        # The tail in front of the batch was scored when it arrived.
        rows = numbered.join(last.select("sensor_id", "tail"), "sensor_id", "left")
        rows = rows.where(F.col("pos") >= F.coalesce("tail", F.lit(0))).select("seq", "sensor_id", "window_id", "ts", "value")
        scored = rows.join(known.withColumn("window_id", F.col("window_id") + 1), ["sensor_id", "window_id"])
        scored = scored.withColumn("anomaly_score", score(method, iqr=F.col("q3") - F.col("q1")))
        scored = scored.select("seq", "sensor_id", "window_id", "ts", "value", "q1", "q3", "anomaly_score")
        scored.write.mode("overwrite").parquet(_batch_path(dest, batch_id))
        latest = known.groupBy("sensor_id").agg(F.max(F.struct("window_id", "q1", "q3")).alias("w"))
        tails = numbered.where(~F.col("_done")).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("tail"))
        fences = latest.join(tails, "sensor_id", "left").select("sensor_id", "w.*", F.coalesce("tail", F.lit(0)).alias("tail"))
        state.write("fences", fences)

    stream = read_parquet_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start_windows(stream, dest, checkpoint, window, emit, trigger_once)


def start_parallel_event_scores(
    spark: SparkSession, source: str, target: str, checkpoint: str, schema: str, *, key: str = "event_type",
    window: int = 100, method: str = "tukey", run: int = 1, max_files_per_trigger: int = 1,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Score a stream of events per ``key`` as windows fill, numbering in parallel.

    Events arrive in the order of :data:`EVENT_ORDER` (nulls first); rows
    equal in every column count once.  Scored rows of micro-batch K go to
    ``target/batch_id=K``, tagged with the ``run`` that emitted them.
    """
    check_method(method)

    def emit(numbered: DataFrame, batch_id: int, state: KeyedState) -> None:
        full = numbered.where(F.col("_done")).drop("_done", "_m", "_base")
        scored = describe_rows(full, [key], EVENT_ORDER, window).withColumn("anomaly_score", score(method))
        scored = scored.drop("q1", "q3", "iqr", "pos").withColumn("run", F.lit(run))
        scored.write.mode("overwrite").parquet(_batch_path(target, batch_id))

    stream = read_parquet_stream(spark, source, schema, max_files_per_trigger).where(F.col(key).isNotNull())
    return _start_windows(
        stream, target, checkpoint, window, emit, trigger_once, dedupe=None, key=key, order=EVENT_ORDER, payload=EVENT_ORDER
    )
