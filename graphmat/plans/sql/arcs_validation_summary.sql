SELECT count(*) AS total_rows,
       count(dst) AS edges,
       count(*) FILTER (WHERE dst IS NULL) AS null_dst,
       count(*) FILTER (WHERE added_at IS NULL) AS null_added_at,
       count(*) FILTER (WHERE dst = src) AS loops,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, added_at, loaded_at FROM arcs)) AS repeated_rows,
       count(*) FILTER (WHERE added_at IS NOT NULL
                        AND epoch_us(loaded_at) - epoch_us(added_at) > 3600000000) AS late_rows,
       count(DISTINCT src) AS distinct_sources
FROM arcs
