-- The document collection after the last numbered change of each user.
WITH raw AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM relay_topic),
un AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t END AS j FROM raw),
obj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM un),
m AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(o, '$.seq') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.seq') AS VARCHAR) AS BIGINT) END AS seq,
         CASE WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(o, '$.login') = 'VARCHAR' THEN json_extract_string(o, '$.login') END AS login,
         CASE WHEN json_type(o, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(o, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(o, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(o, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(o, '$.url') = 'VARCHAR' THEN json_extract_string(o, '$.url') END AS url,
         CASE WHEN json_type(o, '$.state') = 'VARCHAR' THEN json_extract_string(o, '$.state') END AS state,
         CASE WHEN json_type(o, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.log_timestamp') END AS log_timestamp
  FROM obj WHERE o IS NOT NULL),
last AS (
  SELECT * FROM m WHERE seq IS NOT NULL AND user_id IS NOT NULL AND login IS NOT NULL AND state IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC, "offset" DESC, "partition" DESC) = 1),
d AS (
  SELECT CASE WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(o, '$.login') = 'VARCHAR' THEN json_extract_string(o, '$.login') END AS login,
         CASE WHEN json_type(o, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(o, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(o, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(o, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(o, '$.url') = 'VARCHAR' THEN json_extract_string(o, '$.url') END AS url
  FROM (SELECT CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS o FROM user_docs))
SELECT user_id, login, gravatar_id, avatar_url, url FROM d WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM last)
UNION ALL
SELECT user_id, login, gravatar_id, avatar_url, url FROM last WHERE state <> 'DELETE'
