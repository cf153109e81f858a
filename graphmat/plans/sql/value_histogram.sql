SELECT dno, count(*) AS n FROM employees GROUP BY dno
