-- Presence of the seed user (id 1, login 'origin-keeper') in each store.
WITH rel AS (SELECT count(*) AS n FROM user_rows WHERE user_id = 1 AND login = 'origin-keeper'),
doc AS (SELECT count(*) AS n FROM user_docs
        WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) = 1
          AND json_type(doc, '$.login') = 'VARCHAR' AND json_extract_string(doc, '$.login') = 'origin-keeper'),
e AS (SELECT count(*) AS n FROM kv_pairs WHERE key = 'user:1:login' AND value = 'origin-keeper'),
m AS (SELECT count(*) AS n FROM kv_members WHERE set_name = 'user_id' AND member = 'user:1')
SELECT 'relational' AS store, n AS rows, n > 0 AS found FROM rel
UNION ALL SELECT 'document', n, n > 0 FROM doc
UNION ALL SELECT 'key_value', e.n + m.n, e.n > 0 AND m.n > 0 FROM e, m
