SELECT id, min(line_no) AS line_no
FROM (SELECT id, line_no FROM adjacency ORDER BY line_no LIMIT 10)
GROUP BY id
