SELECT exchange, count(*) AS count_operations
FROM bronze
WHERE operation = 'sale'
GROUP BY exchange
