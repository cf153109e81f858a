SELECT id, count(*) AS lines, sum(len(adjacent)) AS neighbours, min(line_no) AS first_line_no
FROM adjacency GROUP BY id HAVING count(*) > 1
