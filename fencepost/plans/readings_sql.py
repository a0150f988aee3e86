"""Reference SQL (DuckDB dialect) for the reading-log and events jobs.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns; the test suite compares the
Spark jobs with them.  They are written the plain way – a whole-sensor
``row_number()`` – which is exactly what the Spark jobs avoid at scale.
Run them with the DuckDB session time zone set to UTC.
"""

# Distinct readings with a value, numbered per sensor by seq, cut into
# windows of ``window``; ``fw`` keeps full windows, ``st`` adds the window's
# quartiles (Hyndman-Fan definition 6 on the non-NaN values).
def reading_windows_sql(window: int, source: str = "readings") -> str:
    return f"""
WITH r AS (
  SELECT * FROM {source} WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1 AS pos FROM r
), w AS (
  SELECT *, pos // {window} AS window_id FROM n
), fw AS (
  SELECT w.* FROM w JOIN (
    SELECT sensor_id, window_id FROM w GROUP BY sensor_id, window_id HAVING count(*) = {window}
  ) USING (sensor_id, window_id)
), srt AS (
  SELECT sensor_id, window_id,
         list_sort(list_filter(list(value), lambda x: NOT isnan(x))) AS s
  FROM fw GROUP BY sensor_id, window_id
), hq AS (
  SELECT sensor_id, window_id, s, len(s) AS n,
         0.25::DOUBLE * (len(s) + 1) AS h1, 0.75::DOUBLE * (len(s) + 1) AS h3 FROM srt
), st AS (
  SELECT sensor_id, window_id, n::INTEGER AS n_values,
    CASE WHEN n = 0 THEN 'NaN'::DOUBLE WHEN h1 < 1 THEN s[1] WHEN h1 >= n THEN s[n]
         ELSE s[floor(h1)::INTEGER] + (h1 - floor(h1)) * (s[floor(h1)::INTEGER + 1] - s[floor(h1)::INTEGER]) END AS q1,
    CASE WHEN n = 0 THEN 'NaN'::DOUBLE WHEN h3 < 1 THEN s[1] WHEN h3 >= n THEN s[n]
         ELSE s[floor(h3)::INTEGER] + (h3 - floor(h3)) * (s[floor(h3)::INTEGER + 1] - s[floor(h3)::INTEGER]) END AS q3
  FROM hq
), sw AS (
  SELECT sensor_id, window_id, n_values, q1, q3, q3 - q1 AS iqr FROM st
), fs AS (
  SELECT fw.*, sw.q1, sw.q3, sw.iqr FROM fw JOIN sw USING (sensor_id, window_id)
)
"""


_WINDOWS = reading_windows_sql(100)


def _band(lo: str, hi: str) -> str:
    return (f"CASE WHEN isnan(value) OR isnan({lo}) OR isnan({hi}) THEN -1.0 "
            f"WHEN value < {lo} THEN 0.0 WHEN value < {hi} THEN 0.5 ELSE 1.0 END")


DEFAULT_SCORE = _band("iqr * 1.5", "iqr * 3")
TUKEY_SCORE = _band("q1 - iqr * 1.5", "q3 + iqr * 1.5")

SEQUENCE_BY_SENSOR_SQL = _WINDOWS + "SELECT seq, sensor_id, pos FROM n"
COUNT_WINDOWS_SQL = _WINDOWS + "SELECT seq, sensor_id, pos, window_id FROM w"
COMPLETE_WINDOWS_SQL = _WINDOWS + "SELECT seq, sensor_id, window_id FROM fw"
COLLECT_WINDOWS_SQL = _WINDOWS + """
SELECT sensor_id, window_id, min(seq) AS first_seq, max(seq) AS last_seq,
       list(seq ORDER BY seq) AS seqs, list(ts ORDER BY seq) AS ts_list, list(value ORDER BY seq) AS "values"
FROM fw GROUP BY sensor_id, window_id"""
WINDOW_QUARTILES_SQL = _WINDOWS + "SELECT sensor_id, window_id, n_values, q1, q3 FROM sw"
WINDOW_IQR_SQL = _WINDOWS + "SELECT sensor_id, window_id, q1, q3, iqr FROM sw"
ATTACH_WINDOW_STATS_SQL = _WINDOWS + "SELECT seq, sensor_id, window_id, value, q1, q3, iqr FROM fs"
FLATTEN_WINDOWS_SQL = _WINDOWS + "SELECT seq, sensor_id, window_id, (pos % 100)::INTEGER AS idx, ts, value FROM fw"
PENDING_TAILS_SQL = _WINDOWS + """
, c AS (SELECT sensor_id, count(*) AS m FROM n GROUP BY sensor_id)
SELECT c.sensor_id, m AS n_readings, (m // 100) * 100 AS emitted, m - (m // 100) * 100 AS pending,
       n.seq AS first_pending_seq, m // 100 AS next_window_id
FROM c LEFT JOIN n ON n.sensor_id = c.sensor_id AND n.pos = (c.m // 100) * 100"""
SCORE_IQR_BANDS_SQL = _WINDOWS + f"SELECT seq, sensor_id, window_id, ts, value, {DEFAULT_SCORE} AS anomaly_score FROM fs"
SCORE_TUKEY_SQL = _WINDOWS + f"SELECT seq, sensor_id, window_id, ts, value, {TUKEY_SCORE} AS anomaly_score FROM fs"
SCORE_TUKEY_FAR_OUT_SQL = _WINDOWS + (
    "SELECT seq, sensor_id, window_id, value, " + _band("q1 - iqr * 3", "q3 + iqr * 3") + " AS anomaly_score FROM fs"
)
SCORE_BOTH_METHODS_SQL = _WINDOWS + (
    f"SELECT seq, sensor_id, window_id, value, q1, q3, iqr, {DEFAULT_SCORE} AS score_default, "
    f"{TUKEY_SCORE} AS score_tukey FROM fs"
)
METHOD_DISAGREEMENT_SQL = _WINDOWS + f"""
SELECT sensor_id, score_default, score_tukey, count(*) AS n FROM (
  SELECT sensor_id, {DEFAULT_SCORE} AS score_default, {TUKEY_SCORE} AS score_tukey FROM fs
) GROUP BY ALL"""
_TUKEY = _WINDOWS + f", sc AS (SELECT *, {TUKEY_SCORE} AS anomaly_score FROM fs)\n"
ANOMALY_COUNTS_PER_SENSOR_SQL = _TUKEY + """
SELECT sensor_id, count(*) // 100 AS n_windows, count(*) AS n_scored,
  count(*) FILTER (WHERE anomaly_score = 0) AS n_low, count(*) FILTER (WHERE anomaly_score = 0.5) AS n_normal,
  count(*) FILTER (WHERE anomaly_score = 1) AS n_high, count(*) FILTER (WHERE anomaly_score = -1) AS n_unscorable
FROM sc GROUP BY sensor_id"""
DAILY_ANOMALY_SHARE_SQL = _TUKEY + """
, d AS (
  SELECT sensor_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n,
    count(*) FILTER (WHERE anomaly_score = 1) AS n_high, count(*) FILTER (WHERE anomaly_score = -1) AS n_unscorable
  FROM sc GROUP BY ALL)
SELECT *, CASE WHEN n - n_unscorable > 0 THEN n_high / (n - n_unscorable) END AS share_high FROM d"""
DEGENERATE_WINDOWS_SQL = _WINDOWS + """
SELECT * FROM (
  SELECT sensor_id, window_id, n_values, q1, q3, iqr,
    CASE WHEN isnan(iqr) THEN 'nan' WHEN isinf(iqr) THEN 'infinite' WHEN iqr = 0 THEN 'zero' END AS kind FROM sw)
WHERE kind IS NOT NULL"""
TO_POINTS_SQL = _TUKEY + """
SELECT seq, 'measurements' AS measurement, sensor_id::VARCHAR AS sensor_tag,
  CASE anomaly_score WHEN 0 THEN '0.0' WHEN 0.5 THEN '0.5' WHEN 1 THEN '1.0' ELSE '-1.0' END AS score_tag,
  value, epoch_ms(ts) AS time_ms FROM sc"""
EPOCH_MILLIS_SQL = """
SELECT DISTINCT seq, ts, epoch_ms(ts) AS time_ms FROM readings"""
UNWRITABLE_POINTS_SQL = _TUKEY + """
SELECT * FROM (
  SELECT sensor_id, count(*) FILTER (WHERE isnan(value)) AS n_nan,
    count(*) FILTER (WHERE value = 'Infinity'::DOUBLE) AS n_pos_inf,
    count(*) FILTER (WHERE value = '-Infinity'::DOUBLE) AS n_neg_inf FROM sc GROUP BY sensor_id)
WHERE n_nan + n_pos_inf + n_neg_inf > 0"""
TOP_ANOMALOUS_SENSORS_SQL = _TUKEY + """
, c AS (SELECT sensor_id, count(*) AS n_scored, count(*) FILTER (WHERE anomaly_score = 1) AS n_high
        FROM sc GROUP BY sensor_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_high / n_scored DESC, n_high DESC, sensor_id)::INTEGER AS rank,
         sensor_id, n_scored, n_high, n_high / n_scored AS share_high FROM c)
WHERE rank <= 10"""
OUTLIER_RUNS_SQL = _TUKEY + """
, ones AS (SELECT *, pos - row_number() OVER (PARTITION BY sensor_id ORDER BY pos) AS g
           FROM sc WHERE anomaly_score = 1)
SELECT sensor_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n,
       arg_min(ts, pos) AS first_ts, arg_max(ts, pos) AS last_ts, max(value) AS max_value
FROM ones GROUP BY sensor_id, g HAVING count(*) >= 3"""
WINDOW_TIME_SPANS_SQL = _WINDOWS + """
, t AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id, window_id ORDER BY seq) AS prev_ts FROM fw)
SELECT sensor_id, window_id, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts,
       min(ts) AS min_ts, max(ts) AS max_ts,
       (count(*) FILTER (WHERE ts < prev_ts))::INTEGER AS n_backward, count(DISTINCT ts)::INTEGER AS n_distinct_ts
FROM t GROUP BY sensor_id, window_id"""
WINDOW_QUARTILE_DRIFT_SQL = _WINDOWS + """
SELECT a.sensor_id, a.window_id, a.q1, a.q3, b.q1 AS prev_q1, b.q3 AS prev_q3,
       a.q1 - b.q1 AS d_q1, a.q3 - b.q3 AS d_q3
FROM sw a LEFT JOIN sw b ON a.sensor_id = b.sensor_id AND b.window_id = a.window_id - 1"""
RESEND_DUPLICATES_SQL = """
SELECT sensor_id, ts, value, count(DISTINCT seq) AS n_copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM readings WHERE value IS NOT NULL GROUP BY sensor_id, ts, value HAVING count(DISTINCT seq) >= 2"""
LATE_READINGS_SQL = """
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
m AS (SELECT *, max(ts) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM r)
SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (WHERE ts < mx) AS n_late,
       max(CASE WHEN ts < mx THEN (epoch_us(mx) - epoch_us(ts)) / 1e6 END)::DOUBLE AS max_lag_seconds
FROM m GROUP BY sensor_id"""
SERIES_INVENTORY_SQL = """
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
c AS (SELECT sensor_id, count(*) AS n_rows FROM readings GROUP BY sensor_id)
SELECT sensor_id, n_rows, count(*) AS n_readings, count(*) FILTER (WHERE value IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(value)) AS n_nan, count(*) FILTER (WHERE isinf(value)) AS n_infinite,
  min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS min_ts, max(ts) AS max_ts,
  (count(*) - count(*) FILTER (WHERE value IS NULL)) // 100 AS n_full_windows
FROM r JOIN c USING (sensor_id) GROUP BY sensor_id, n_rows"""


def _events(key: str, window: int, method: str, cols: str) -> str:
    score = TUKEY_SCORE if method == "tukey" else DEFAULT_SCORE
    return f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE {key} IS NOT NULL AND value IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY {key}
        ORDER BY event_id, ts NULLS FIRST, user_id NULLS FIRST, value NULLS FIRST, props NULLS FIRST) - 1 AS pos FROM e),
w AS (SELECT *, pos // {window} AS window_id FROM n),
fw AS (SELECT w.* FROM w JOIN (SELECT {key} AS k, window_id FROM w GROUP BY ALL HAVING count(*) = {window}) f
       ON w.{key} = f.k AND w.window_id = f.window_id),
srt AS (SELECT {key} AS k, window_id, list_sort(list_filter(list(value), lambda x: NOT isnan(x))) AS s
        FROM fw GROUP BY ALL),
hq AS (SELECT k, window_id, s, len(s) AS n, 0.25::DOUBLE * (len(s) + 1) AS h1, 0.75::DOUBLE * (len(s) + 1) AS h3
       FROM srt),
st AS (SELECT k, window_id,
    CASE WHEN n = 0 THEN 'NaN'::DOUBLE WHEN h1 < 1 THEN s[1] WHEN h1 >= n THEN s[n]
         ELSE s[floor(h1)::INTEGER] + (h1 - floor(h1)) * (s[floor(h1)::INTEGER + 1] - s[floor(h1)::INTEGER]) END AS q1,
    CASE WHEN n = 0 THEN 'NaN'::DOUBLE WHEN h3 < 1 THEN s[1] WHEN h3 >= n THEN s[n]
         ELSE s[floor(h3)::INTEGER] + (h3 - floor(h3)) * (s[floor(h3)::INTEGER + 1] - s[floor(h3)::INTEGER]) END AS q3
  FROM hq),
fs AS (SELECT fw.*, q1, q3, q3 - q1 AS iqr FROM fw JOIN st ON fw.{key} = st.k AND fw.window_id = st.window_id)
SELECT {cols}, {score} AS anomaly_score FROM fs"""


DETECT_ANOMALIES_EVENTS_SQL = _events("event_type", 100, "tukey", "event_id, event_type, window_id, ts, value")
DETECT_ANOMALIES_EVENTS_DEFAULT_SQL = _events("event_type", 100, "default", "event_id, event_type, window_id, value")
SCORE_TUKEY_EVENTS_N7_SQL = _events("event_type", 7, "tukey", "event_id, event_type, window_id, value")
USER_WINDOWS_EVENTS_N7_SQL = _events("user_id", 7, "default", "event_id, user_id, window_id, value")

def stuck_sensor_runs_sql(min_length: int = 100) -> str:
    return _WINDOWS + f"""
, g AS (SELECT *, pos - row_number() OVER (PARTITION BY sensor_id, value ORDER BY pos) AS island FROM n)
SELECT sensor_id, value, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n,
       arg_min(ts, pos) AS first_ts, arg_max(ts, pos) AS last_ts
FROM g GROUP BY sensor_id, value, island HAVING count(*) >= {min_length}"""


STUCK_SENSOR_RUNS_SQL = stuck_sensor_runs_sql(100)
DEVICE_CLOCK_FAULTS_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, ts, received_at FROM readings),
o AS (SELECT *, epoch_us(ts) - epoch_us(received_at) AS off FROM r),
f AS (SELECT *, CASE WHEN off > 60 * 1000000::BIGINT THEN 'ahead'
                     WHEN off < -365 * 86400 * 1000000::BIGINT THEN 'reset' END AS fault FROM o)
SELECT sensor_id, fault, count(*) AS n_readings, min(seq) AS first_seq, max(seq) AS last_seq,
       min(off) / 1e6 AS min_offset_seconds, max(off) / 1e6 AS max_offset_seconds
FROM f WHERE fault IS NOT NULL GROUP BY sensor_id, fault"""


def _window_size_scores(window: int) -> str:
    counts = ", ".join(
        f"count(*) FILTER (WHERE sc = {v}) AS n_{n}" for n, v in (("low", 0.0), ("normal", 0.5), ("high", 1.0), ("unscorable", -1.0))
    )
    parts = [
        f"SELECT sensor_id, {window} AS window, '{m}' AS method, count(*) AS n_scored, {counts} "
        f"FROM (SELECT sensor_id, {sc} AS sc FROM fs) GROUP BY sensor_id"
        for m, sc in (("default", DEFAULT_SCORE), ("tukey", TUKEY_SCORE))
    ]
    return f"SELECT * FROM ({reading_windows_sql(window)} {' UNION ALL '.join(parts)})"


WINDOW_SIZE_SCORES_SQL = " UNION ALL ".join(_window_size_scores(w) for w in (25, 50, 100, 200, 400))

SITE_OUTLIER_HOURS_SQL = _TUKEY + """
, carried AS (
  SELECT sc.seq, sc.sensor_id, sc.ts, sc.anomaly_score, c.logger, c.sensor_id AS held
  FROM sc JOIN sensor_channels c ON c.wired_at <= sc.ts
  QUALIFY row_number() OVER (PARTITION BY sc.seq, c.logger, c.position ORDER BY c.wired_at DESC, c.channel_id DESC) = 1
), s AS (
  SELECT DISTINCT seq, sensor_id, ts, anomaly_score, split_part(logger, '/', 1) AS site FROM carried WHERE held = sensor_id
), h AS (
  SELECT site, date_trunc('hour', ts) AS hour, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
         count(DISTINCT sensor_id) FILTER (WHERE anomaly_score = 1) AS n_sensors_high FROM s GROUP BY ALL
)
SELECT *, n_sensors_high / n_sensors AS share_high FROM h"""

FENCE_CALIBRATION_SQL = _WINDOWS + """
, d AS (
  SELECT sensor_id, greatest((value - q3) / iqr, (q1 - value) / iqr) AS k FROM fs
  WHERE isfinite(value) AND isfinite(iqr) AND iqr <> 0
), ranked AS (
  SELECT sensor_id, k, rank() OVER (PARTITION BY sensor_id ORDER BY k DESC) - 1 AS outside,
         count(*) OVER (PARTITION BY sensor_id) AS n FROM d
)
SELECT sensor_id, any_value(n) AS n, min(k) FILTER (WHERE outside * 1000 <= n * 50) AS k_50,
       min(k) FILTER (WHERE outside * 1000 <= n * 10) AS k_10, min(k) FILTER (WHERE outside * 1000 <= n) AS k_1
FROM ranked GROUP BY sensor_id"""


def store_sql(score: str) -> str:
    return f"""
  SELECT sensor_id::VARCHAR AS sensor_tag, epoch_ms(ts) AS time_ms, arg_max(value, seq) AS value,
    CASE {score} WHEN 0 THEN '0.0' WHEN 0.5 THEN '0.5' WHEN 1 THEN '1.0' ELSE '-1.0' END AS score_tag
  FROM fs WHERE isfinite(value) GROUP BY ALL"""


METHOD_SWITCH_CHANGES_SQL = _WINDOWS + f"""
, o AS ({store_sql(DEFAULT_SCORE)}
), t AS ({store_sql(TUKEY_SCORE)}
)
SELECT sensor_tag, score_tag, time_ms, CASE WHEN t.value IS NULL THEN 'delete' ELSE 'write' END AS action, t.value
FROM o FULL JOIN t USING (sensor_tag, score_tag, time_ms)
WHERE o.value IS NULL OR t.value IS NULL OR o.value <> t.value"""
