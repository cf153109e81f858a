-- Links by the clusters of their two ends: nearest of the first ten vertices within eight hops, else none.
WITH RECURSIVE edges AS (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency),
walk(id, centroid, depth) AS (
  SELECT id, id, 0 FROM (SELECT id FROM adjacency ORDER BY line_no LIMIT 10)
  UNION
  SELECT e.dst, w.centroid, w.depth + 1 FROM walk w JOIN edges e ON w.id = e.src WHERE w.depth < 8
),
nearest AS (SELECT id, min((depth, centroid)) AS best FROM walk GROUP BY id),
clusters AS (SELECT id, best[2] AS centroid FROM nearest)
SELECT f.centroid AS from_centroid, t.centroid AS to_centroid, count(*) AS links
FROM edges e LEFT JOIN clusters f ON f.id = e.src LEFT JOIN clusters t ON t.id = e.dst
GROUP BY ALL
