WITH m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL)
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM m a JOIN m b ON a.j = b.i GROUP BY a.i, b.j
