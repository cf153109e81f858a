SELECT degree, count(*) AS n
FROM (SELECT id, sum(len(adjacent)) AS degree FROM adjacency GROUP BY id)
WHERE degree > 0
GROUP BY degree
