-- Key-value writes for each user's last change in feed order.
WITH feed AS (
  SELECT 1 AS src, * FROM user_log_after UNION ALL SELECT 0, * FROM user_log_before WHERE state = 'DELETE'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_timestamp DESC, src DESC, log_id DESC) AS rn
  FROM feed WHERE state IN ('INSERT', 'UPDATE', 'DELETE') AND user_id IS NOT NULL),
w AS (SELECT * FROM ranked WHERE rn = 1),
cells AS (
  SELECT user_id, state, 'login' AS field, login AS value FROM w UNION ALL
  SELECT user_id, state, 'gravatar_id', gravatar_id FROM w UNION ALL
  SELECT user_id, state, 'avatar_url', avatar_url FROM w UNION ALL
  SELECT user_id, state, 'url', url FROM w)
SELECT CASE WHEN state = 'DELETE' OR value IS NULL THEN 'del' ELSE 'set' END AS action,
       'user:' || user_id || ':' || field AS target, NULL::VARCHAR AS member,
       CASE WHEN state = 'DELETE' OR value IS NULL THEN NULL ELSE value END AS value
FROM cells
UNION ALL
SELECT CASE WHEN state = 'DELETE' THEN 'srem' ELSE 'sadd' END, 'user_id', 'user:' || user_id, NULL FROM w
