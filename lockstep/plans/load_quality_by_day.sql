-- Per archive day: all lines, lines that yield a user row, and lines set aside per reason.
WITH r AS (
  SELECT substr(archive, 1, 10) AS day,
         CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(body, '$.actor'), 'NULL') <> 'OBJECT' THEN 'no_actor'
              WHEN coalesce(json_type(body, '$.actor.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                   OR TRY_CAST(CAST(json_extract(body, '$.actor.id') AS VARCHAR) AS BIGINT) IS NULL THEN 'bad_user_id'
              WHEN coalesce(json_type(body, '$.actor.login'), 'NULL') <> 'VARCHAR' THEN 'no_login'
         END AS reason
  FROM event_lines)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason = 'blank') AS blank, count(*) FILTER (WHERE reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE reason = 'no_actor') AS no_actor, count(*) FILTER (WHERE reason = 'bad_user_id') AS bad_user_id,
       count(*) FILTER (WHERE reason = 'no_login') AS no_login
FROM r GROUP BY day
