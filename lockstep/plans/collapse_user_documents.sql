-- The latest document of each user, by log time and object id; deleted users give no row.
WITH d AS (
  SELECT oid,
         CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN json_extract_string(doc, '$.login') END AS login,
         CASE WHEN json_type(doc, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(doc, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(doc, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(doc, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') END AS url,
         CASE WHEN json_type(doc, '$.state') = 'VARCHAR' THEN json_extract_string(doc, '$.state') END AS state,
         CASE WHEN json_type(doc, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.log_timestamp') END AS log_text
  FROM user_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
timed AS (
  SELECT *, CASE WHEN regexp_matches(log_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN TRY_CAST(log_text AS TIMESTAMP) END AS log_time
  FROM d WHERE user_id IS NOT NULL AND login IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_time DESC NULLS LAST, oid DESC) AS rn FROM timed)
SELECT user_id, oid, login, gravatar_id, avatar_url, url FROM ranked WHERE rn = 1 AND state IS DISTINCT FROM 'DELETE'
