-- Every drift between the key-value replica and the 2024-03-06 snapshot.
WITH s AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
           WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND user_id IS NOT NULL),
e AS (SELECT 'user:' || user_id || ':' || field AS key, value FROM (
        SELECT user_id, 'login' AS field, login AS value FROM s UNION ALL
        SELECT user_id, 'gravatar_id', gravatar_id FROM s UNION ALL
        SELECT user_id, 'avatar_url', avatar_url FROM s UNION ALL
        SELECT user_id, 'url', url FROM s) WHERE value IS NOT NULL),
a AS (SELECT key, value FROM kv_pairs WHERE starts_with(key, 'user:')),
em AS (SELECT DISTINCT 'user:' || user_id AS member FROM s),
am AS (SELECT member FROM kv_members WHERE set_name = 'user_id')
SELECT 'entry' AS kind, coalesce(e.key, a.key) AS name,
       CASE WHEN a.key IS NULL THEN 'missing' WHEN e.key IS NULL THEN 'surplus' ELSE 'different' END AS problem,
       e.value AS expected_value, a.value AS actual_value
FROM e FULL OUTER JOIN a ON e.key = a.key
WHERE a.key IS NULL OR e.key IS NULL OR e.value <> a.value
UNION ALL
SELECT 'member', coalesce(em.member, am.member),
       CASE WHEN am.member IS NULL THEN 'missing' ELSE 'surplus' END, em.member, am.member
FROM em FULL OUTER JOIN am ON em.member = am.member
WHERE em.member IS NULL OR am.member IS NULL
