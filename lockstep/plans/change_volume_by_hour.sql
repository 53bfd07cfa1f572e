-- Feed rows per UTC hour of log time and state.
WITH feed AS (
  SELECT state, log_timestamp FROM user_log_after
  UNION ALL SELECT state, log_timestamp FROM user_log_before WHERE state = 'DELETE')
SELECT date_trunc('hour', log_timestamp AT TIME ZONE 'UTC') AS hour, state, count(*) AS changes
FROM feed GROUP BY 1, 2
