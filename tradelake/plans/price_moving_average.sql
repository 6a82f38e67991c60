SELECT operation_id, symbol, timestamp, price,
       avg(price) OVER (PARTITION BY symbol
                        ORDER BY timestamp, operation_id NULLS LAST, price NULLS LAST
                        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_avg
FROM routed
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
