-- The tagged user rows of the 2024-03-04 load, one per non-blank line.
WITH u AS (SELECT line_id,
       CASE WHEN json_type(body, '$.actor.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(CAST(json_extract(body, '$.actor.id') AS VARCHAR) AS BIGINT) END AS user_id,
       CASE WHEN json_type(body, '$.actor.login') = 'VARCHAR' THEN json_extract_string(body, '$.actor.login') END AS login,
       CASE WHEN json_type(body, '$.actor.gravatar_id') = 'VARCHAR' THEN json_extract_string(body, '$.actor.gravatar_id') END AS gravatar_id,
       CASE WHEN json_type(body, '$.actor.avatar_url') = 'VARCHAR' THEN json_extract_string(body, '$.actor.avatar_url') END AS avatar_url,
       CASE WHEN json_type(body, '$.actor.url') = 'VARCHAR' THEN json_extract_string(body, '$.actor.url') END AS url
FROM (SELECT line_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                AND json_type(body, '$.actor') = 'OBJECT' THEN body END AS body
      FROM event_lines
      WHERE starts_with(archive, '2024-03-04-') AND
        body IS NOT NULL AND NOT regexp_matches(body, '^\s*$'))
)
SELECT user_id, login, gravatar_id, avatar_url, url, 'spark_write' AS spark_temp FROM u
