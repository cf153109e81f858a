SELECT degree, count(*) AS n
FROM (SELECT src, count(*) AS degree FROM arcs WHERE dst IS NOT NULL GROUP BY src)
GROUP BY degree
