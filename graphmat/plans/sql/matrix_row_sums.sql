WITH m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M' AND v IS NOT NULL)
SELECT i, sum(v) AS total, count(*) AS entries FROM m GROUP BY i
