WITH t AS (SELECT file_name, line_no, p, CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS d
           FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM raw_lines WHERE kind = 'departments'))
SELECT file_name, line_no, (d IS NOT NULL) AS ok,
       CASE WHEN d IS NOT NULL THEN p[1] END AS name,
       CASE WHEN d IS NOT NULL THEN d END AS dno
FROM t
