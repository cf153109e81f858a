SELECT matrix, count(*) AS entries, count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(DISTINCT (i, j)) AS cells, count(DISTINCT i) AS distinct_rows, count(DISTINCT j) AS distinct_cols,
       min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
FROM matrix_entries GROUP BY matrix
