SELECT CASE WHEN batch_id >= 0 THEN batch_id END AS source_batch, seq, person_name, symbol,
       timestamp, exchange, currency, price, operation
FROM bronze
WHERE operation_id IS NULL
