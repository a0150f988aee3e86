"""Reference SQL (DuckDB dialect, time zone UTC) for the jobs on sensors and the store."""

from fencepost.plans.other_sql import LATEST_POINTS_SQL
from fencepost.plans.readings_sql import DEFAULT_SCORE, TUKEY_SCORE, reading_windows_sql, store_sql

_CLOCK = "epoch_us(ts) - epoch_us(received_at) NOT BETWEEN -365 * 86400 * 1000000::BIGINT AND 60 * 1000000::BIGINT"
SILENT_SENSORS_SQL = f"""
WITH t AS (SELECT DISTINCT sensor_id, ts FROM readings WHERE NOT ({_CLOCK})),
g AS (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS next_ts FROM t),
d AS (SELECT *, epoch_us(coalesce(next_ts, (SELECT max(ts) FROM t))) - epoch_us(ts) AS gap FROM g),
m AS (SELECT sensor_id, quantile_disc(gap, 0.5) AS typical FROM d WHERE next_ts IS NOT NULL GROUP BY sensor_id)
SELECT sensor_id, ts AS silent_from, next_ts AS silent_until, gap / 1e6 AS silence_seconds, typical / 1e6 AS typical_seconds
FROM d JOIN m USING (sensor_id) WHERE gap > 10 * typical"""

CLEAN_READINGS_TO_POINTS_SQL = f"""
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
a AS (SELECT *, CASE WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value' WHEN {_CLOCK} THEN 'clock' END AS fault FROM r),
b AS (SELECT seq, sensor_id, ts, value, CASE WHEN fault IS NULL AND
        row_number() OVER (PARTITION BY sensor_id, ts, value, fault IS NULL ORDER BY seq) > 1 THEN 'resend' ELSE fault END AS fault FROM a),
p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq)
        - row_number() OVER (PARTITION BY sensor_id, value ORDER BY seq) AS run FROM b WHERE fault IS NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY sensor_id, value, run) >= 100 AS stuck FROM p),
clean AS (SELECT seq, sensor_id, ts, value FROM c WHERE NOT stuck),
scores AS ({reading_windows_sql(100, "clean")} SELECT seq, window_id, {TUKEY_SCORE} AS anomaly_score FROM fs)
SELECT b.seq, b.sensor_id, coalesce(b.fault, CASE WHEN stuck THEN 'stuck' WHEN anomaly_score IS NULL THEN 'pending' ELSE 'scored' END)
         AS status, window_id, anomaly_score
FROM b LEFT JOIN c USING (seq) LEFT JOIN scores USING (seq)"""

AUDIT_STORE_SQL = f"""
WITH e AS ({reading_windows_sql(100)} {store_sql(DEFAULT_SCORE)}), s AS ({LATEST_POINTS_SQL}),
w AS (SELECT sensor_tag, score_tag, time_ms, value FROM s WHERE measurement = 'measurements')
SELECT sensor_tag, (make_timestamp(time_ms * 1000))::DATE AS day,
  count(*) FILTER (WHERE e.value = w.value) AS n_right, count(*) FILTER (WHERE e.value <> w.value) AS n_outdated,
  count(*) FILTER (WHERE w.value IS NULL) AS n_missing, count(*) FILTER (WHERE e.value IS NULL) AS n_unexplained
FROM e FULL JOIN w USING (sensor_tag, score_tag, time_ms) GROUP BY ALL"""
