WITH RECURSIVE seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY line_no LIMIT 10)), edges AS (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency),
walk(id, centroid, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, w.centroid, w.depth + 1 FROM walk w JOIN edges e ON w.id = e.src WHERE w.depth < 8
),
nearest AS (SELECT id, min(depth) AS depth FROM walk GROUP BY id),
reached AS (
  SELECT w.id, min(w.centroid) AS centroid, w.depth
  FROM walk w JOIN nearest n ON w.id = n.id AND w.depth = n.depth GROUP BY w.id, w.depth
),
state AS (
  SELECT coalesce(v.id, r.id) AS id, r.centroid, CAST(r.depth AS INTEGER) AS depth
  FROM (SELECT DISTINCT id FROM adjacency) v FULL JOIN reached r ON v.id = r.id
)
SELECT id, centroid, depth FROM state
