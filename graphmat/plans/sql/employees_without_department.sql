SELECT emp_id, name, dno FROM employees e
WHERE dno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
