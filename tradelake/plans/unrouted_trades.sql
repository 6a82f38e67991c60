SELECT operation, count(*) AS n_rows
FROM bronze
WHERE operation IS NULL OR operation NOT IN ('sale', 'purchase')
GROUP BY operation
