SELECT day, degree, count(*) AS n
FROM (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(added_at) / 86400000000) AS INTEGER) AS day,
         src, count(*) AS degree
  FROM arcs WHERE dst IS NOT NULL AND added_at IS NOT NULL
  GROUP BY 1, 2
)
GROUP BY day, degree
