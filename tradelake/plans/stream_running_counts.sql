SELECT exchange, operation, count(*) AS n_messages, sum(price) AS total_price
FROM decoded
WHERE NOT is_corrupt
GROUP BY exchange, operation
