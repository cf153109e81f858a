SELECT key, avg(value) AS mean FROM measures GROUP BY key
