"""Time-series points: shaping, line protocol, and reading the write log back.

A scored reading becomes a point with measurement ``measurements``, tags
``anomalyScore`` and ``sensorId`` (both text) and one double field
``value``, stamped in epoch milliseconds.  The score is a tag and therefore
part of the point's identity: rescoring a reading adds a second point,
while an equal (measurement, sensor, score, time) overwrites the earlier
write.  Line protocol cannot carry NaN or infinite values; such points are
left out of the text and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.functions.numbers import java_double_text

MEASUREMENT = "measurements"
IDENTITY = ["measurement", "sensor_tag", "score_tag", "time_ms"]


def escape_tag(col: Column) -> Column:
    """Escape commas, spaces and equals signs in a tag value."""
    return F.regexp_replace(col, r"([ ,=])", r"\\$1")


def unescape_tag(col: Column) -> Column:
    return F.regexp_replace(col, r"\\([ ,=])", "$1")


def score_tag(score: Column) -> Column:
    """Spell a score as its tag text: ``0.0``, ``0.5``, ``1.0`` or ``-1.0``."""
    return java_double_text(score.cast("double"))


def to_points(scored: DataFrame, sensor: str, time_ms: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape scored readings as points; ``value`` unchanged (NaN kept here)."""
    return scored.select(
        *keep,
        F.lit(MEASUREMENT).alias("measurement"),
        F.col(sensor).cast("string").alias("sensor_tag"),
        score_tag(F.col("anomaly_score")).alias("score_tag"),
        F.col("value"),
        time_ms.alias("time_ms"),
    )


def is_writable(value: Column) -> Column:
    """Line protocol carries only finite doubles."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def line_protocol(points: DataFrame) -> Column:
    """``measurements,anomalyScore=S,sensorId=I value=V T`` for a points frame."""
    return F.concat(
        F.col("measurement"),
        F.lit(",anomalyScore="),
        escape_tag(F.col("score_tag")),
        F.lit(",sensorId="),
        escape_tag(F.col("sensor_tag")),
        F.lit(" value="),
        java_double_text(F.col("value")),
        F.lit(" "),
        F.col("time_ms").cast("string"),
    )


def with_lines(points: DataFrame) -> DataFrame:
    """Writable points with their ``line``; non-finite values give no row."""
    return points.where(is_writable(F.col("value"))).withColumn("line", line_protocol(points))


# --- reading the store's write log -------------------------------------

_TAG = r"((?:[^,=\\ ]|\\[ ,=])+)"
_LINE = rf"^((?:[^,\\ ]|\\[ ,])+),(anomalyScore|sensorId)={_TAG},(anomalyScore|sensorId)={_TAG} value=([^ ]*)(?: ([^ ]*))?\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_point_lines(log: DataFrame) -> DataFrame:
    """Parse line-protocol text of the write log into point columns.

    ``problem`` is the first failing check: ``format`` (shape, measurement
    or tag keys), ``sensor`` (id not a decimal integer), ``value`` (empty,
    NaN, infinite or not a decimal number) or ``time`` (missing or longer
    than 13 digits); null when the line is ok.  Parsed columns are null
    unless ok.
    """
    line = F.col("line")

    def g(i: int) -> Column:
        return F.regexp_extract(line, _LINE, i)

    shaped = line.rlike(_LINE)
    k1, v1, k2, v2 = g(2), unescape_tag(g(3)), g(4), unescape_tag(g(5))
    keys_ok = ((k1 == "anomalyScore") & (k2 == "sensorId")) | ((k1 == "sensorId") & (k2 == "anomalyScore"))
    sensor = F.when(k1 == "sensorId", v1).otherwise(v2)
    score = F.when(k1 == "anomalyScore", v1).otherwise(v2)
    vtext, ttext = g(6), g(7)
    sensor_ok = sensor.rlike(r"^[+-]?[0-9]+\z")
    # A decimal spelling may still overflow to infinity (1e999).
    value_ok = vtext.rlike(_DECIMAL) & (F.abs(vtext.try_cast("double")) != F.lit(float("inf")))
    time_ok = ttext.rlike(r"^[0-9]{1,13}\z")
    problem = (
        F.when(~shaped | ~keys_ok, F.lit("format"))
        .when(~sensor_ok, F.lit("sensor"))
        .when(~value_ok, F.lit("value"))
        .when(~time_ok, F.lit("time"))
    )
    parsed = log.select(
        "write_id", "batch_id", "received_at", "line",
        problem.alias("problem"), unescape_tag(g(1)).alias("_m"), sensor.alias("_s"), score.alias("_t"),
        vtext.alias("_v"), ttext.alias("_ts"),
    )
    ok = F.col("problem").isNull()
    return parsed.select(
        "write_id", "batch_id", "received_at", "line",
        ok.alias("ok"), "problem",
        F.when(ok, F.col("_m")).alias("measurement"),
        F.when(ok, F.col("_s")).alias("sensor_tag"),
        F.when(ok, F.col("_t")).alias("score_tag"),
        F.when(ok, F.col("_v").try_cast("double")).alias("value"),
        F.when(ok, F.col("_ts").try_cast("bigint")).alias("time_ms"),
    )


def latest_points(parsed: DataFrame) -> DataFrame:
    """Per point identity, the last write (largest ``write_id``) and the count of writes."""
    ok = parsed.where(F.col("ok"))
    last = F.max_by(F.struct("value", "write_id"), "write_id")
    return ok.groupBy(*IDENTITY).agg(last.alias("_l"), F.count(F.lit(1)).alias("n_writes")).select(
        *IDENTITY, "_l.value", "_l.write_id", "n_writes"
    )


def point_overwrites(parsed: DataFrame) -> DataFrame:
    """Identities written with at least two distinct values."""
    ok = parsed.where(F.col("ok"))
    out = ok.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", "write_id").alias("first_value"),
        F.max_by("value", "write_id").alias("last_value"),
    )
    return out.where(F.col("n_values") >= 2)


def point_replays(log: DataFrame) -> DataFrame:
    """Write batches in which some line text occurs more than once."""
    per_line = log.groupBy("batch_id", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_f"), F.max("received_at").alias("_l")
    )
    out = per_line.groupBy("batch_id").agg(
        F.sum("_n").alias("n_writes"),
        F.count(F.lit(1)).alias("n_distinct_lines"),
        F.min("_f").alias("first_received_at"),
        F.max("_l").alias("last_received_at"),
        F.max("_n").alias("_max"),
    )
    return out.where(F.col("_max") > 1).drop("_max")


def rescored_points(parsed: DataFrame) -> DataFrame:
    """(measurement, sensor, time) groups written under more than one score tag."""
    ok = parsed.where(F.col("ok"))
    keys = ["measurement", "sensor_tag", "time_ms"]
    out = ok.groupBy(*keys).agg(
        F.array_sort(F.collect_set("score_tag")).alias("scores"),
        F.max_by("score_tag", "write_id").alias("latest_score"),
    )
    return out.withColumn("n_scores", F.size("scores").cast("bigint")).where(F.col("n_scores") >= 2).select(
        *keys, "n_scores", "scores", "latest_score"
    )


def daily_points(parsed: DataFrame) -> DataFrame:
    """Per series (measurement, sensor) and UTC day: count, range, mean and last value, and counts per score.

    Of the writes for one time only the last counts, whatever its score, so replayed, overwritten and
    rescored points count once.
    """
    last = F.max_by(F.struct("value", "score_tag"), "write_id").alias("_l")
    points = parsed.where(F.col("ok")).groupBy("measurement", "sensor_tag", "time_ms").agg(last)
    day = F.date_from_unix_date(F.floor(F.col("time_ms") / F.lit(86_400_000)).cast("int")).alias("day")
    value, tag = F.col("_l.value"), F.col("_l.score_tag")
    scores = {"low": "0.0", "normal": "0.5", "high": "1.0", "unscorable": "-1.0"}
    return points.groupBy("measurement", "sensor_tag", day).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.max_by(value, "time_ms").alias("last_value"),
        *[F.count_if(tag == text).alias(f"n_{name}") for name, text in scores.items()],
    )
