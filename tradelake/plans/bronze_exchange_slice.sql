SELECT operation_id, person_name, symbol, timestamp, exchange, currency, price, operation
FROM bronze
WHERE exchange = 'NRDX'
