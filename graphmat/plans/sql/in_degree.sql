SELECT dst AS id, count(*) AS degree FROM arcs WHERE dst IS NOT NULL GROUP BY dst
