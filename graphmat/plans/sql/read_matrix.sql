WITH t AS (SELECT file_name, line_no, CASE kind WHEN 'matrix_m' THEN 'M' ELSE 'N' END AS matrix,
                  CAST(CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS BIGINT) AS a, CAST(CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS BIGINT) AS b, CASE WHEN regexp_full_match(coalesce(p[3], ''), '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)') THEN TRY_CAST(p[3] AS DOUBLE) END AS c
           FROM (SELECT file_name, line_no, kind, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM raw_lines WHERE kind IN ('matrix_m', 'matrix_n')))
SELECT file_name, line_no, matrix, (a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL) AS ok,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN a END AS i,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN b END AS j,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN c END AS v
FROM t
