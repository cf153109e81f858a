SELECT degree, count(*) AS n
FROM (SELECT dst, count(*) AS degree FROM arcs WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY degree
