-- Lines filed in a later hourly archive than the hour their event was created in.
WITH t AS (
  SELECT line_id, archive,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.created_at') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(body, '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
              THEN try_strptime(json_extract_string(body, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created,
         make_timestamp(CAST(substr(archive, 1, 4) AS BIGINT), CAST(substr(archive, 6, 2) AS BIGINT),
                        CAST(substr(archive, 9, 2) AS BIGINT),
                        CAST(regexp_extract(archive, '^\d{4}-\d{2}-\d{2}-(\d{1,2})\.json$', 1) AS BIGINT), 0, 0) AS hour
  FROM event_lines)
SELECT line_id, archive, created AS created_at,
       CAST(date_diff('hour', date_trunc('hour', created), hour) AS BIGINT) AS lag_hours
FROM t WHERE created < hour
