WITH t AS (SELECT file_name, line_no, CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS a, CASE WHEN regexp_full_match(coalesce(p[2], ''), '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)') THEN TRY_CAST(p[2] AS DOUBLE) END AS b
           FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM raw_lines WHERE kind = 'pairs'))
SELECT file_name, line_no, (a IS NOT NULL AND b IS NOT NULL) AS ok,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS key,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS value
FROM t
