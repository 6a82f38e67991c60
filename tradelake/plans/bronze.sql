SELECT operation_id, person_name, symbol, timestamp, exchange, currency, price, operation,
       batch_id, seq
FROM snapshots
WHERE cut = 2147483647
