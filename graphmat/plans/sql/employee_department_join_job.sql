SELECT e.dno, e.name AS ename, d.name AS dname FROM employees e JOIN departments d ON e.dno = d.dno
