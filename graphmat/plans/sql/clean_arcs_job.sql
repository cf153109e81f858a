-- One row per arc: deliveries with equal ends and creation time are merged.
SELECT src, dst, added_at, min(loaded_at) AS loaded_at, count(*) AS deliveries
FROM arcs
WHERE dst IS NOT NULL
GROUP BY src, dst, added_at
