WITH s AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM raw_lines WHERE kind = 'adjacency'),
t AS (SELECT file_name, line_no, CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS a,
             CASE WHEN len(p) >= 2 AND p[len(p)] = '' THEN p[2:len(p) - 1] ELSE p[2:] END AS tail
      FROM s),
u AS (SELECT file_name, line_no, a,
             list_transform(tail, lambda x: CASE WHEN regexp_full_match(coalesce(x, ''), '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS vals FROM t),
w AS (SELECT file_name, line_no, a, vals,
             a IS NOT NULL AND coalesce(list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)), true) AS good
      FROM u)
SELECT file_name, line_no, good AS ok, CASE WHEN good THEN a END AS id, CASE WHEN good THEN vals END AS adjacent
FROM w
