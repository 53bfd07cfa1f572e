-- The repository rows of the 2024-03-04 load, one per non-blank line.
WITH r AS (SELECT line_id,
       CASE WHEN json_type(body, '$.repo.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(CAST(json_extract(body, '$.repo.id') AS VARCHAR) AS BIGINT) END AS repo_id,
       CASE WHEN json_type(body, '$.repo.name') = 'VARCHAR' THEN json_extract_string(body, '$.repo.name') END AS name,
       CASE WHEN json_type(body, '$.repo.url') = 'VARCHAR' THEN json_extract_string(body, '$.repo.url') END AS url
FROM (SELECT line_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                AND json_type(body, '$.repo') = 'OBJECT' THEN body END AS body
      FROM event_lines
      WHERE starts_with(archive, '2024-03-04-') AND
        body IS NOT NULL AND NOT regexp_matches(body, '^\s*$'))
)
SELECT repo_id, name, url FROM r
