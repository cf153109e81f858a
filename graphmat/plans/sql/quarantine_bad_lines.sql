WITH s AS (SELECT file_name, line_no, kind, line, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM raw_lines),
t AS (SELECT *, CASE WHEN len(p) >= 2 AND p[len(p)] = '' THEN p[2:len(p) - 1] ELSE p[2:] END AS tail FROM s),
v AS (
  SELECT file_name, line_no, kind, line,
    CASE kind
      WHEN 'edges' THEN CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END IS NOT NULL
      WHEN 'adjacency' THEN CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END IS NOT NULL
           AND coalesce(list_bool_and(list_transform(tail, lambda x: CASE WHEN regexp_full_match(coalesce(x, ''), '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END IS NOT NULL)), true)
      WHEN 'matrix_m' THEN CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(coalesce(p[3], ''), '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)') THEN TRY_CAST(p[3] AS DOUBLE) END IS NOT NULL
      WHEN 'matrix_n' THEN CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(coalesce(p[3], ''), '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)') THEN TRY_CAST(p[3] AS DOUBLE) END IS NOT NULL
      WHEN 'employees' THEN len(p) >= 3 AND CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END IS NOT NULL
      WHEN 'departments' THEN CASE WHEN regexp_full_match(coalesce(p[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END IS NOT NULL
      WHEN 'pairs' THEN CASE WHEN regexp_full_match(coalesce(p[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(coalesce(p[2], ''), '([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)') THEN TRY_CAST(p[2] AS DOUBLE) END IS NOT NULL
      ELSE false
    END AS good
  FROM t)
SELECT file_name, line_no, kind, line FROM v WHERE NOT coalesce(good, false)
