-- Message values as JSON text, one layer of JSON string encoding undone.
WITH raw AS (SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM change_topic)
SELECT "partition", "offset", CASE WHEN json_valid(t) AND json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t END AS payload
FROM raw
