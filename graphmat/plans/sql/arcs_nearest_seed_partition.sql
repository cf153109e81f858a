WITH RECURSIVE
edges AS (SELECT DISTINCT src, dst FROM arcs WHERE dst IS NOT NULL),
hubs AS (
  SELECT src AS id FROM arcs WHERE dst IS NOT NULL GROUP BY src ORDER BY count(*) DESC, src LIMIT 10
),
walk(id, centroid, depth) AS (
  SELECT id, id, 0 FROM hubs
  UNION
  SELECT e.dst, w.centroid, w.depth + 1 FROM walk w JOIN edges e ON w.id = e.src WHERE w.depth < 8
),
nearest AS (SELECT id, min(depth) AS depth FROM walk GROUP BY id),
owner AS (SELECT w.id, min(w.centroid) AS centroid FROM walk w JOIN nearest n USING (id) WHERE w.depth = n.depth GROUP BY w.id)
SELECT centroid, count(*) AS size FROM owner GROUP BY centroid
