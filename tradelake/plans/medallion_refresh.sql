SELECT operation AS side, exchange, count(*) AS count_operations
FROM routed
GROUP BY operation, exchange
