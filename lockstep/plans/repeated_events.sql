-- Event ids (top-level JSON string id) that occur on two or more lines.
WITH ids AS (
  SELECT line_id, archive, json_extract_string(body, '$.id') AS event_id
  FROM event_lines
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') = 'VARCHAR')
SELECT event_id, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT archive) AS archives
FROM ids GROUP BY event_id HAVING count(*) >= 2
