SELECT line_no, CAST(pos AS INTEGER) AS pos, src, dst
FROM (SELECT line_no, id AS src, unnest(adjacent) AS dst, unnest(generate_series(1, len(adjacent))) AS pos FROM adjacency)
