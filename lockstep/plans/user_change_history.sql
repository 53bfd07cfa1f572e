-- Each after-log insert or update with the time it stayed valid and what ended it.
WITH feed AS (
  SELECT 'after' AS source_log, 1 AS src, * FROM user_log_after
  UNION ALL SELECT 'before', 0, * FROM user_log_before WHERE state = 'DELETE'),
known AS (SELECT * FROM feed WHERE state IN ('INSERT', 'UPDATE', 'DELETE')),
linked AS (
  SELECT *, lead(log_timestamp) OVER w AS valid_to, lead(state) OVER w AS ended_by FROM known
  WINDOW w AS (PARTITION BY user_id ORDER BY log_timestamp, src, log_id))
SELECT log_id, user_id, login, gravatar_id, avatar_url, url, log_timestamp AS valid_from, valid_to, ended_by
FROM linked WHERE source_log = 'after' AND state IN ('INSERT', 'UPDATE')
