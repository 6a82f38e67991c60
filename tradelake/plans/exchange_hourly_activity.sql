SELECT exchange, date_trunc('hour', timestamp) AS hour, count(*) AS n_trades,
       count(DISTINCT person_name) AS n_traders, count(DISTINCT symbol) AS n_symbols
FROM routed
WHERE timestamp IS NOT NULL
GROUP BY ALL
