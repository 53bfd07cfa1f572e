-- Rows of one load whose copy counts differ between the relational table and the documents.
WITH rel AS (
  SELECT user_id, login, gravatar_id, avatar_url, url, count(*) AS n
  FROM user_rows WHERE spark_temp = 'spark_write' GROUP BY ALL),
d AS (
  SELECT CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN json_extract_string(doc, '$.login') END AS login,
         CASE WHEN json_type(doc, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(doc, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(doc, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(doc, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') END AS url,
         CASE WHEN json_type(doc, '$.spark_temp') = 'VARCHAR' THEN json_extract_string(doc, '$.spark_temp') END AS spark_temp
  FROM user_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
doc AS (
  SELECT user_id, login, gravatar_id, avatar_url, url, count(*) AS n
  FROM d WHERE spark_temp = 'spark_write' GROUP BY ALL)
SELECT coalesce(rel.user_id, doc.user_id) AS user_id, coalesce(rel.login, doc.login) AS login,
       coalesce(rel.gravatar_id, doc.gravatar_id) AS gravatar_id,
       coalesce(rel.avatar_url, doc.avatar_url) AS avatar_url, coalesce(rel.url, doc.url) AS url,
       coalesce(rel.n, 0) AS relational_copies, coalesce(doc.n, 0) AS document_copies
FROM rel FULL OUTER JOIN doc
  ON rel.user_id IS NOT DISTINCT FROM doc.user_id AND rel.login IS NOT DISTINCT FROM doc.login
 AND rel.gravatar_id IS NOT DISTINCT FROM doc.gravatar_id AND rel.avatar_url IS NOT DISTINCT FROM doc.avatar_url
 AND rel.url IS NOT DISTINCT FROM doc.url
WHERE coalesce(rel.n, 0) <> coalesce(doc.n, 0)
