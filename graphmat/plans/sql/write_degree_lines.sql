SELECT CAST(src AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS value
FROM arcs WHERE dst IS NOT NULL GROUP BY src
