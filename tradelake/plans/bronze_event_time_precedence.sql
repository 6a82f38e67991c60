SELECT operation_id, person_name, symbol, timestamp, NULLIF(exchange, '') AS exchange, currency,
       price, operation
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY operation_id, CASE WHEN operation_id IS NULL THEN batch_id END
    ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, batch_id DESC, seq DESC NULLS LAST, price DESC, exchange DESC, operation DESC, person_name DESC, symbol DESC, currency DESC) AS rn
  FROM versions
) ranked
WHERE rn = 1 OR (operation_id IS NULL AND batch_id = -1)
