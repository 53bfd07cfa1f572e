-- Documents as typed user columns in source order, with the object id.
SELECT oid,
       CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
       CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN json_extract_string(doc, '$.login') END AS login,
       CASE WHEN json_type(doc, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(doc, '$.gravatar_id') END AS gravatar_id,
       CASE WHEN json_type(doc, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(doc, '$.avatar_url') END AS avatar_url,
       CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') END AS url,
       CASE WHEN json_type(doc, '$.spark_temp') = 'VARCHAR' THEN json_extract_string(doc, '$.spark_temp') END AS spark_temp
FROM (SELECT oid, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS doc FROM user_docs)
