SELECT operation_id, person_name, symbol, CAST(timestamp AS TIMESTAMP) AS timestamp, exchange,
       currency, price, operation, -1 AS batch_id, CAST(NULL AS BIGINT) AS seq
FROM trade_base
UNION ALL
SELECT operation_id, person_name, symbol, timestamp, exchange, currency, price, operation,
       batch_id, seq
FROM decoded
WHERE NOT is_corrupt
