SELECT src AS id, list_sort(list(dst)) AS adjacent FROM arcs WHERE dst IS NOT NULL GROUP BY src
