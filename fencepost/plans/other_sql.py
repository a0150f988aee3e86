"""Reference SQL (DuckDB dialect) for the point-log and submission jobs.

Run over the tables registered as views under their names, with the
DuckDB session time zone set to UTC; the test suite compares the Spark jobs
with these statements.
"""

POINT_REPLAYS_SQL = """
SELECT batch_id, count(*) AS n_writes, count(DISTINCT line) AS n_distinct_lines,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM point_log GROUP BY batch_id HAVING count(*) > count(DISTINCT line)"""

VALIDATE_RUN_OPTIONS_SQL = """
WITH c AS (
  SELECT run_id, window_arg, method_arg,
    CASE WHEN input_path IS NULL THEN 'missing_input'
         WHEN dbname IS NULL THEN 'missing_dbname'
         WHEN window_arg IS NOT NULL AND NOT (regexp_full_match(window_arg, '[+-]?[0-9]+')
              AND length(regexp_replace(window_arg, '^[+-]', '')) <= 18
              AND TRY_CAST(window_arg AS HUGEINT) BETWEEN 1 AND 2147483647) THEN 'bad_window'
         WHEN method_arg IS NOT NULL AND method_arg NOT IN ('default', 'tukey') THEN 'bad_method' END AS reason
  FROM detector_runs)
SELECT run_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN coalesce(TRY_CAST(window_arg AS HUGEINT), 100)::INTEGER END AS "window",
  CASE WHEN reason IS NULL THEN coalesce(method_arg, 'default') END AS method
FROM c"""

# The write log parsed: shape, tag keys in either order, then sensor, value
# and time checks in that order; parsed columns only for ok lines.
_PARSED = r"""
WITH g AS (
  SELECT write_id, batch_id, line,
    regexp_matches(line, '^((?:[^,\\ ]|\\[ ,])+),(anomalyScore|sensorId)=((?:[^,=\\ ]|\\[ ,=])+),(anomalyScore|sensorId)=((?:[^,=\\ ]|\\[ ,=])+) value=([^ ]*)(?: ([^ ]*))?$') AS shaped,
    regexp_extract(line, '^((?:[^,\\ ]|\\[ ,])+),(anomalyScore|sensorId)=((?:[^,=\\ ]|\\[ ,=])+),(anomalyScore|sensorId)=((?:[^,=\\ ]|\\[ ,=])+) value=([^ ]*)(?: ([^ ]*))?$',
                   ['m', 'k1', 'v1', 'k2', 'v2', 'v', 't']) AS p
  FROM point_log
), f AS (
  SELECT write_id, batch_id, shaped, p.k1, p.k2, p.v, p.t,
    regexp_replace(p.m, '\\([ ,=])', '\1', 'g') AS m,
    regexp_replace(CASE WHEN p.k1 = 'sensorId' THEN p.v1 ELSE p.v2 END, '\\([ ,=])', '\1', 'g') AS sensor,
    regexp_replace(CASE WHEN p.k1 = 'anomalyScore' THEN p.v1 ELSE p.v2 END, '\\([ ,=])', '\1', 'g') AS score
  FROM g
), c AS (
  SELECT *,
    CASE WHEN NOT shaped OR NOT ((k1 = 'anomalyScore' AND k2 = 'sensorId') OR (k1 = 'sensorId' AND k2 = 'anomalyScore'))
           THEN 'format'
         WHEN NOT regexp_full_match(sensor, '[+-]?[0-9]+') THEN 'sensor'
         WHEN NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR isinf(TRY_CAST(v AS DOUBLE)) THEN 'value'
         WHEN NOT regexp_full_match(coalesce(t, ''), '[0-9]{1,13}') THEN 'time' END AS problem
  FROM f
), parsed AS (
  SELECT write_id, batch_id, problem IS NULL AS ok, problem,
    CASE WHEN problem IS NULL THEN m END AS measurement,
    CASE WHEN problem IS NULL THEN sensor END AS sensor_tag,
    CASE WHEN problem IS NULL THEN score END AS score_tag,
    CASE WHEN problem IS NULL THEN TRY_CAST(v AS DOUBLE) END AS value,
    CASE WHEN problem IS NULL THEN TRY_CAST(t AS BIGINT) END AS time_ms
  FROM c
)
"""

PARSE_POINT_LINES_SQL = _PARSED + "SELECT * FROM parsed"

LATEST_POINTS_SQL = _PARSED + """
SELECT measurement, sensor_tag, score_tag, time_ms, arg_max(value, write_id) AS value,
       max(write_id) AS write_id, count(*) AS n_writes
FROM parsed WHERE ok GROUP BY measurement, sensor_tag, score_tag, time_ms"""

POINT_OVERWRITES_SQL = _PARSED + """
SELECT measurement, sensor_tag, score_tag, time_ms, count(*) AS n_writes, count(DISTINCT value) AS n_values,
       arg_min(value, write_id) AS first_value, arg_max(value, write_id) AS last_value
FROM parsed WHERE ok GROUP BY measurement, sensor_tag, score_tag, time_ms HAVING count(DISTINCT value) >= 2"""

RESCORED_POINTS_SQL = _PARSED + """
SELECT measurement, sensor_tag, time_ms, count(DISTINCT score_tag) AS n_scores,
       list_sort(list(DISTINCT score_tag)) AS scores, arg_max(score_tag, write_id) AS latest_score
FROM parsed WHERE ok GROUP BY measurement, sensor_tag, time_ms HAVING count(DISTINCT score_tag) >= 2"""

DAILY_POINTS_SQL = _PARSED + """
, last AS (
  SELECT measurement, sensor_tag, time_ms, arg_max(value, write_id) AS v, arg_max(score_tag, write_id) AS s
  FROM parsed WHERE ok GROUP BY ALL
)
SELECT measurement, sensor_tag, (DATE '1970-01-01' + (time_ms // 86400000)::INTEGER)::DATE AS day, count(*) AS n_points,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, arg_max(v, time_ms) AS last_value,
       count(*) FILTER (WHERE s = '0.0') AS n_low, count(*) FILTER (WHERE s = '0.5') AS n_normal,
       count(*) FILTER (WHERE s = '1.0') AS n_high, count(*) FILTER (WHERE s = '-1.0') AS n_unscorable
FROM last GROUP BY ALL"""
