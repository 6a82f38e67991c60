SELECT exchange, count(*) AS count_operations
FROM bronze
WHERE operation = 'purchase'
GROUP BY exchange
