-- Raw documents against the document contract.
SELECT oid, v AS violations, len(v) = 0 AS valid FROM (
  SELECT oid,
         CASE WHEN NOT (json_valid(doc) AND json_type(doc) = 'OBJECT') THEN ['unreadable']
              ELSE list_filter([
                CASE WHEN coalesce(json_type(doc, '$.user_id'), '') NOT IN ('BIGINT', 'UBIGINT')
                       OR TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) IS NULL THEN 'user_id' END,
                CASE WHEN coalesce(json_type(doc, '$.login'), '') <> 'VARCHAR' THEN 'login' END,
                CASE WHEN coalesce(json_type(doc, '$.gravatar_id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                       OR coalesce(json_type(doc, '$.avatar_url'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                       OR coalesce(json_type(doc, '$.url'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'optional_type' END
              ], lambda x: x IS NOT NULL) END AS v
  FROM user_docs)
