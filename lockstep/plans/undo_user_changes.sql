-- Per user changed from 2024-03-05 on: what restores the state before that.
WITH c AS (
  SELECT 'after' AS log, * FROM user_log_after WHERE state IN ('INSERT', 'UPDATE')
  UNION ALL BY NAME
  SELECT 'before' AS log, * FROM user_log_before WHERE state IN ('UPDATE', 'DELETE')),
late AS (SELECT *, min(log_timestamp) OVER (PARTITION BY user_id) AS first_time FROM c
         WHERE user_id IS NOT NULL AND log_timestamp >= TIMESTAMPTZ '2024-03-05 00:00:00+00'),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, log ORDER BY log_id) AS rn FROM late WHERE log_timestamp = first_time),
u AS (SELECT user_id, bool_or(state = 'INSERT') AND NOT bool_or(state = 'DELETE') AS created, bool_or(log = 'before') AS known
      FROM f GROUP BY user_id)
SELECT u.user_id, CASE WHEN created THEN 'remove' WHEN known THEN 'restore' ELSE 'unknown' END AS action,
       login, gravatar_id, avatar_url, url
FROM u LEFT JOIN f ON f.user_id = u.user_id AND f.log = 'before' AND f.rn = 1 AND NOT u.created
