SELECT b.exchange, CAST(hour(timezone(r.time_zone, CAST(b.timestamp AS TIMESTAMP) AT TIME ZONE 'UTC')) AS INT) AS local_hour,
       count(*) AS n_trades
FROM routed b
JOIN exchange_regions r ON b.exchange = r.exchange
WHERE b.timestamp IS NOT NULL
GROUP BY ALL
