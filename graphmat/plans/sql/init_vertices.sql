WITH seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY line_no LIMIT 10))
SELECT v.id, s.id AS centroid, CASE WHEN s.id IS NOT NULL THEN 0 END AS depth
FROM (SELECT DISTINCT id FROM adjacency) v LEFT JOIN seeds s USING (id)
