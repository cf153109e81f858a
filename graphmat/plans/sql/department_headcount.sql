SELECT d.dno, d.dname, count(e.dno) AS employees
FROM (SELECT DISTINCT dno, name AS dname FROM departments WHERE dno IS NOT NULL) d
LEFT JOIN employees e ON e.dno = d.dno
GROUP BY d.dno, d.dname
