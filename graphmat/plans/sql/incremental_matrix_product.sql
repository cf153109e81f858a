WITH m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL), n AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'N' AND v IS NOT NULL)
SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j
