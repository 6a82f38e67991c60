SELECT operation_id, seq, arrived_at, person_name, symbol, timestamp, exchange, currency, price,
       operation
FROM (
  SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY arrived_at, seq) AS rn
  FROM decoded
  WHERE NOT is_corrupt AND operation_id IS NOT NULL
) t
WHERE rn = 1
