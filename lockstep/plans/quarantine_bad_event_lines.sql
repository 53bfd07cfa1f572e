-- Lines that cannot yield a user row, with the first failed check.
SELECT line_id, archive, line_no, body, reason FROM (
  SELECT line_id, archive, line_no, body,
         CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(body, '$.actor'), 'NULL') <> 'OBJECT' THEN 'no_actor'
              WHEN coalesce(json_type(body, '$.actor.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                   OR TRY_CAST(CAST(json_extract(body, '$.actor.id') AS VARCHAR) AS BIGINT) IS NULL THEN 'bad_user_id'
              WHEN coalesce(json_type(body, '$.actor.login'), 'NULL') <> 'VARCHAR' THEN 'no_login'
         END AS reason
  FROM event_lines)
WHERE reason IS NOT NULL
