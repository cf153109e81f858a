WITH p AS (SELECT DISTINCT src, dst FROM arcs WHERE dst IS NOT NULL AND src <> dst)
SELECT p.src AS id, count(*) AS targets, count(q.src) AS reciprocated
FROM p LEFT JOIN p AS q ON q.src = p.dst AND q.dst = p.src
GROUP BY p.src
