SELECT operation AS side, operation_id, person_name, symbol, timestamp, exchange, currency, price, operation
FROM snapshots
WHERE cut IN (575, 1151, 1727) AND operation IN ('sale', 'purchase')
