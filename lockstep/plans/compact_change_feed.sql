-- The last feed row per user and UTC hour, in feed order.
WITH feed AS (
  SELECT 'after' AS source_log, 1 AS src, * FROM user_log_after
  UNION ALL SELECT 'before', 0, * FROM user_log_before WHERE state = 'DELETE'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, date_trunc('hour', log_timestamp AT TIME ZONE 'UTC')
                               ORDER BY log_timestamp DESC, src DESC, log_id DESC) AS rn FROM feed)
SELECT source_log, log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM ranked WHERE rn = 1
