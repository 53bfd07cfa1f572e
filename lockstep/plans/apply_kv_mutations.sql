-- The key-value replica after applying the feed's mutations.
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
  SELECT user_id, state, 'url', url FROM w),
em AS (SELECT 'user:' || user_id || ':' || field AS key,
              CASE WHEN state = 'DELETE' OR value IS NULL THEN NULL ELSE value END AS v FROM cells),
mm AS (SELECT 'user:' || user_id AS member, state <> 'DELETE' AS keep FROM w)
SELECT 'entry' AS kind, key AS name, value FROM kv_pairs WHERE key NOT IN (SELECT key FROM em)
UNION ALL SELECT 'entry', key, v FROM em WHERE v IS NOT NULL
UNION ALL SELECT DISTINCT 'member', set_name, member FROM kv_members
  WHERE NOT (set_name = 'user_id' AND member IN (SELECT member FROM mm))
UNION ALL SELECT 'member', 'user_id', member FROM mm WHERE keep
