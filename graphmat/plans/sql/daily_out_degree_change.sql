WITH d AS (SELECT src AS id, DATE '1970-01-01' + CAST(floor(epoch_us(added_at) / 86400000000) AS INTEGER) AS day,
                  count(*) AS degree
           FROM arcs WHERE dst IS NOT NULL AND added_at IS NOT NULL GROUP BY 1, 2)
SELECT id, day, degree, degree - lag(degree) OVER (PARTITION BY id ORDER BY day) AS change FROM d
