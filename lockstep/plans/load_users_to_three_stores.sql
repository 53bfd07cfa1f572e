-- The key-value store after each user's newest row of the 2024-03-04 load is written to it.
WITH u AS (SELECT line_id,
       CASE WHEN json_type(body, '$.actor.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(CAST(json_extract(body, '$.actor.id') AS VARCHAR) AS BIGINT) END AS user_id,
       CASE WHEN json_type(body, '$.actor.login') = 'VARCHAR' THEN json_extract_string(body, '$.actor.login') END AS login,
       CASE WHEN json_type(body, '$.actor.gravatar_id') = 'VARCHAR' THEN json_extract_string(body, '$.actor.gravatar_id') END AS gravatar_id,
       CASE WHEN json_type(body, '$.actor.avatar_url') = 'VARCHAR' THEN json_extract_string(body, '$.actor.avatar_url') END AS avatar_url,
       CASE WHEN json_type(body, '$.actor.url') = 'VARCHAR' THEN json_extract_string(body, '$.actor.url') END AS url
FROM (SELECT line_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                AND json_type(body, '$.actor') = 'OBJECT' THEN body END AS body
      FROM event_lines
      WHERE starts_with(archive, '2024-03-04-') AND
        body IS NOT NULL AND NOT regexp_matches(body, '^\s*$'))
),
newest AS (
  SELECT * FROM u WHERE user_id IS NOT NULL AND login IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1),
writes AS (
  SELECT 'user:' || user_id || ':' || f.field AS key, f.value AS value
  FROM newest, unnest([{'field': 'login', 'value': login}, {'field': 'gravatar_id', 'value': gravatar_id},
                       {'field': 'avatar_url', 'value': avatar_url}, {'field': 'url', 'value': url}]) AS t(f))
SELECT 'entry' AS kind, key AS name, value FROM writes WHERE value IS NOT NULL
UNION ALL
SELECT 'entry', key, value FROM kv_pairs WHERE key NOT IN (SELECT key FROM writes)
UNION ALL
SELECT 'member', set_name, member FROM (
  SELECT set_name, member FROM kv_members UNION SELECT 'user_id', 'user:' || user_id FROM newest)
