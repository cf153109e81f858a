WITH links AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM arcs WHERE src <> dst
),
ends AS (SELECT a AS id, b AS other FROM links UNION ALL SELECT b, a FROM links),
neighbours AS (SELECT id, count(*) AS neighbours FROM ends GROUP BY id),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS id
    FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
),
triangles AS (SELECT id, count(*) AS triangles FROM corners GROUP BY id),
vertices AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs WHERE dst IS NOT NULL)
SELECT id,
       coalesce(neighbours, 0) AS neighbours,
       coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM vertices LEFT JOIN neighbours USING (id) LEFT JOIN triangles USING (id)
