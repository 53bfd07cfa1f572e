-- The key-value replica with each user's last valid change message applied.
WITH raw AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM change_topic),
un AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t END AS j FROM raw),
obj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM un),
dec AS (
  SELECT "partition", "offset", key, value, "timestamp", o IS NULL AS corrupt,
         CASE WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(o, '$.login') = 'VARCHAR' THEN json_extract_string(o, '$.login') END AS login,
         CASE WHEN json_type(o, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(o, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(o, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(o, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(o, '$.url') = 'VARCHAR' THEN json_extract_string(o, '$.url') END AS url,
         CASE WHEN json_type(o, '$.state') = 'VARCHAR' THEN json_extract_string(o, '$.state') END AS state,
         CASE WHEN json_type(o, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.log_timestamp') END AS log_text
  FROM obj),
timed AS (
  SELECT *, CASE WHEN regexp_matches(log_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN TRY_CAST(log_text AS TIMESTAMP) END AS log_time
  FROM dec),
valid AS (
  SELECT * FROM timed
  WHERE NOT corrupt AND user_id IS NOT NULL AND login IS NOT NULL AND length(login) <= 255
    AND coalesce(length(gravatar_id), 0) <= 255 AND coalesce(length(avatar_url), 0) <= 255
    AND coalesce(length(url), 0) <= 255 AND state IN ('INSERT', 'UPDATE', 'DELETE') AND log_time IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_time DESC, "offset" DESC, "partition" DESC) AS rn
           FROM valid),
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
