SELECT symbol, CAST(timestamp AS DATE) AS day,
       first(price ORDER BY timestamp, operation_id NULLS LAST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, operation_id NULLS LAST, price) AS close,
       count(*) AS n_trades
FROM routed
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
