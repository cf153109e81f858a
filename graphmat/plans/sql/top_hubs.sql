SELECT CAST(rank AS INTEGER) AS rank, id, degree
FROM (
  SELECT row_number() OVER (ORDER BY degree DESC, id) AS rank, id, degree
  FROM (SELECT src AS id, count(*) AS degree FROM arcs WHERE dst IS NOT NULL GROUP BY src)
)
WHERE rank <= 20
