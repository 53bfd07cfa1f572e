-- Documents whose texts are a logged change's texts as JSON escapes without backslashes.
WITH d AS (
  SELECT oid,
         CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN json_extract_string(doc, '$.login') END AS login,
         CASE WHEN json_type(doc, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(doc, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(doc, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(doc, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') END AS url,
         CASE WHEN json_type(doc, '$.state') = 'VARCHAR' THEN json_extract_string(doc, '$.state') END AS state,
         CASE WHEN json_type(doc, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.log_timestamp') END AS log_text
  FROM user_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
feed AS (
  SELECT user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
  UNION ALL
  SELECT user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_before WHERE state = 'DELETE'),
l AS (SELECT *, strftime(date_trunc('millisecond', log_timestamp), '%Y-%m-%d %H:%M:%S.%f') AS log_text FROM feed),
texts AS (SELECT DISTINCT unnest([login, gravatar_id, avatar_url, url]) AS t FROM l),
damaged AS (
  SELECT t, coalesce(array_to_string(list_transform(list_filter(regexp_extract_all(t, '(?s).'), lambda c: c <> '\'),
    lambda c: CASE WHEN unicode(c) BETWEEN 32 AND 126 THEN c
      WHEN c = chr(10) THEN 'n' WHEN c = chr(13) THEN 'r' WHEN c = chr(9) THEN 't' WHEN c = chr(8) THEN 'b' WHEN c = chr(12) THEN 'f'
      WHEN unicode(c) < 65536 THEN 'u' || lpad(lower(to_hex(unicode(c))), 4, '0')
      ELSE 'u' || lower(to_hex(55296 + (unicode(c) - 65536) // 1024)) || 'u' || lower(to_hex(56320 + (unicode(c) - 65536) % 1024))
      END), ''), '') AS text
  FROM texts WHERE t IS NOT NULL),
j AS (
  SELECT d.oid, l.user_id, l.login, l.gravatar_id, l.avatar_url, l.url,
         (d.login, d.gravatar_id, d.avatar_url, d.url) IS NOT DISTINCT FROM (l.login, l.gravatar_id, l.avatar_url, l.url) AS intact,
         (d.login, d.gravatar_id, d.avatar_url, d.url)
           IS NOT DISTINCT FROM (a.text, b.text, c.text, e.text) AS fits
  FROM d JOIN l ON d.user_id = l.user_id AND d.state = l.state AND d.log_text = l.log_text
  LEFT JOIN damaged AS a ON a.t = l.login LEFT JOIN damaged AS b ON b.t = l.gravatar_id
  LEFT JOIN damaged AS c ON c.t = l.avatar_url LEFT JOIN damaged AS e ON e.t = l.url)
SELECT DISTINCT oid, user_id, login, gravatar_id, avatar_url, url FROM j
WHERE fits AND oid NOT IN (SELECT oid FROM j WHERE intact) AND oid IN (
  SELECT oid FROM (SELECT DISTINCT oid, login, gravatar_id, avatar_url, url FROM j WHERE fits) GROUP BY oid HAVING count(*) = 1)
