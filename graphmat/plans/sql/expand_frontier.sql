WITH seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY line_no LIMIT 10)), edges AS (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency)
SELECT e.dst AS id, e.src AS centroid, 1 AS depth FROM edges e JOIN seeds s ON e.src = s.id
