SELECT file_name, line_no, a AS src, b AS dst
FROM (SELECT DISTINCT file_name, line_no,
             CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS a,
             CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS b
      FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p
            FROM raw_lines WHERE kind = 'edges'))
WHERE a IS NOT NULL AND b IS NOT NULL
