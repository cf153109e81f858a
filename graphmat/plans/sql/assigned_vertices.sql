WITH seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY line_no LIMIT 10)), edges AS (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency), state0 AS (
  SELECT v.id, s.id AS centroid, CASE WHEN s.id IS NOT NULL THEN 0 END AS depth
  FROM (SELECT DISTINCT id FROM adjacency) v LEFT JOIN seeds s USING (id)
),
best AS (SELECT e.dst AS id, min(e.src) AS centroid, 1 AS depth FROM edges e JOIN seeds s ON e.src = s.id GROUP BY e.dst),
state1 AS (
  SELECT coalesce(a.id, b.id) AS id,
         CASE WHEN a.centroid IS NOT NULL THEN a.centroid ELSE b.centroid END AS centroid,
         CASE WHEN a.centroid IS NOT NULL THEN a.depth ELSE b.depth END AS depth
  FROM state0 a FULL JOIN best b ON a.id = b.id
)
SELECT id, centroid, depth FROM state1 WHERE centroid IS NOT NULL
