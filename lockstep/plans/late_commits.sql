-- Feed rows committed (log_id order) after a row of the same log with a later timestamp.
WITH feed AS (
  SELECT 'after' AS source_log, log_id, user_id, state, log_timestamp FROM user_log_after
  UNION ALL
  SELECT 'before', log_id, user_id, state, log_timestamp FROM user_log_before WHERE state = 'DELETE'),
w AS (
  SELECT *, max(log_timestamp) OVER (PARTITION BY source_log ORDER BY log_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM feed)
SELECT source_log, log_id, user_id, state, log_timestamp, seen_before,
       CAST((epoch_us(seen_before) - epoch_us(log_timestamp)) / 1000 AS BIGINT) AS lag_ms
FROM w WHERE log_timestamp < seen_before
