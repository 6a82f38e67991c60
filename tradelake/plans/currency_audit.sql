SELECT currency, count(*) AS n_rows, count(DISTINCT exchange) AS n_exchanges
FROM bronze
WHERE currency IS DISTINCT FROM 'USD'
GROUP BY currency
