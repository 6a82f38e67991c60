SELECT b.operation AS side, r.region, count(*) AS count_operations,
       count(DISTINCT b.exchange) AS n_exchanges
FROM routed b
LEFT JOIN exchange_regions r ON b.exchange = r.exchange
GROUP BY b.operation, r.region
