SELECT operation_id, person_name, symbol, timestamp, exchange, currency, price, operation
FROM snapshots
WHERE cut = 863
