-- User-id buckets (user_id mod 64, null to -1) whose bags of load rows differ between stores.
WITH rel AS (
  SELECT user_id, login, gravatar_id, avatar_url, url FROM user_rows WHERE spark_temp = 'spark_write'),
d AS (
  SELECT CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN json_extract_string(doc, '$.login') END AS login,
         CASE WHEN json_type(doc, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(doc, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(doc, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(doc, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') END AS url,
         CASE WHEN json_type(doc, '$.spark_temp') = 'VARCHAR' THEN json_extract_string(doc, '$.spark_temp') END AS spark_temp
  FROM user_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
doc AS (SELECT user_id, login, gravatar_id, avatar_url, url FROM d WHERE spark_temp = 'spark_write'),
both_sides AS (
  SELECT *, 1 AS r, 0 AS dd FROM rel UNION ALL SELECT *, 0 AS r, 1 AS dd FROM doc),
per_row AS (
  SELECT CASE WHEN user_id IS NULL THEN -1 ELSE CAST(((user_id % 64) + 64) % 64 AS INTEGER) END AS bucket,
         sum(r) AS r, sum(dd) AS dd
  FROM both_sides GROUP BY user_id, login, gravatar_id, avatar_url, url)
SELECT bucket, CAST(sum(r) AS BIGINT) AS relational_rows, CAST(sum(dd) AS BIGINT) AS document_rows
FROM per_row GROUP BY bucket HAVING bool_or(r <> dd)
