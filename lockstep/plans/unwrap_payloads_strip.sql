-- Message values with every backslash deleted, then one leading and one trailing quote stripped.
WITH raw AS (SELECT "partition", "offset", replace(decode(value), chr(92), '') AS t FROM change_topic)
SELECT "partition", "offset", regexp_replace(regexp_replace(t, '^"', ''), '"$', '') AS payload FROM raw
