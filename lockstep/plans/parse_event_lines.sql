-- Every non-blank archive line with its typed actor and repo structs and a corrupt marker.
WITH r AS (
  SELECT line_id, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM event_lines WHERE body IS NOT NULL AND NOT regexp_matches(body, '^\s*$')),
l AS (SELECT line_id, is_obj, CASE WHEN is_obj THEN body END AS body FROM r)
SELECT line_id,
       CASE WHEN is_obj AND json_type(body, '$.actor') = 'OBJECT' THEN struct_pack(
         id := CASE WHEN json_type(body, '$.actor.id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(CAST(json_extract(body, '$.actor.id') AS VARCHAR) AS BIGINT) END,
         login := CASE WHEN json_type(body, '$.actor.login') = 'VARCHAR' THEN json_extract_string(body, '$.actor.login') END,
         gravatar_id := CASE WHEN json_type(body, '$.actor.gravatar_id') = 'VARCHAR' THEN json_extract_string(body, '$.actor.gravatar_id') END,
         url := CASE WHEN json_type(body, '$.actor.url') = 'VARCHAR' THEN json_extract_string(body, '$.actor.url') END,
         avatar_url := CASE WHEN json_type(body, '$.actor.avatar_url') = 'VARCHAR' THEN json_extract_string(body, '$.actor.avatar_url') END)
       END AS actor,
       CASE WHEN is_obj AND json_type(body, '$.repo') = 'OBJECT' THEN struct_pack(
         id := CASE WHEN json_type(body, '$.repo.id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(CAST(json_extract(body, '$.repo.id') AS VARCHAR) AS BIGINT) END,
         name := CASE WHEN json_type(body, '$.repo.name') = 'VARCHAR' THEN json_extract_string(body, '$.repo.name') END,
         url := CASE WHEN json_type(body, '$.repo.url') = 'VARCHAR' THEN json_extract_string(body, '$.repo.url') END)
       END AS repo,
       NOT is_obj AS corrupt
FROM l
