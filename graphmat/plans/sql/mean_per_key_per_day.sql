SELECT key, DATE '1970-01-01' + CAST(floor(epoch_us(recorded_at) / 86400000000) AS INTEGER) AS day,
       avg(value) AS mean
FROM measures GROUP BY 1, 2
