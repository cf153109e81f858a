SELECT src AS id, count(DISTINCT dst) AS neighbours FROM arcs WHERE dst IS NOT NULL GROUP BY src
