WITH m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL)
SELECT i, j, sum(v) AS v FROM m GROUP BY i, j ORDER BY i, j
