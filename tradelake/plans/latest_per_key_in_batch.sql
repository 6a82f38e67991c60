SELECT batch_id, seq, operation_id, person_name, symbol, timestamp, exchange, currency, price,
       operation
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id, operation_id
    ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, seq DESC) AS rn
  FROM decoded
  WHERE NOT is_corrupt
) t
WHERE rn = 1
