SELECT i, j, v FROM matrix_entries WHERE matrix = 'M'
