WITH w AS (SELECT time_bucket(INTERVAL 1 HOUR, added_at::TIMESTAMP) AS window_start, loaded_at::TIMESTAMP AS loaded_at
           FROM arcs WHERE added_at IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS arcs
FROM w
WHERE loaded_at <= window_start + INTERVAL 2 HOUR
GROUP BY window_start
