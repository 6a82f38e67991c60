WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, operation_id
      ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, seq DESC) AS rn
    FROM decoded WHERE NOT is_corrupt) t
  WHERE rn = 1
),
vers AS (
  SELECT operation_id, -1 AS batch_id, CAST(NULL AS BIGINT) AS seq, CAST(timestamp AS TIMESTAMP) AS timestamp,
         NULLIF(exchange, '') AS exchange, price, operation
  FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY operation_id
      ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, price DESC, exchange DESC, operation DESC, person_name DESC, symbol DESC, currency DESC) AS brn
    FROM trade_base WHERE operation_id IS NOT NULL) b
  WHERE brn = 1
  ) base_rep
  UNION ALL
  SELECT operation_id, batch_id, seq, timestamp, NULLIF(exchange, ''), price, operation
  FROM kept WHERE operation_id IS NOT NULL
),
steps AS (
  SELECT *, lag(batch_id) OVER w AS prev_b, lag(timestamp) OVER w AS old_timestamp,
         lag(exchange) OVER w AS old_exchange, lag(price) OVER w AS old_price,
         lag(operation) OVER w AS old_operation
  FROM vers
  WINDOW w AS (PARTITION BY operation_id ORDER BY batch_id)
)
SELECT batch_id, seq, operation_id,
       CASE WHEN prev_b IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       old_timestamp, timestamp AS new_timestamp, old_exchange, exchange AS new_exchange,
       old_price, price AS new_price, old_operation, operation AS new_operation
FROM steps
WHERE batch_id >= 0
UNION ALL
SELECT batch_id, seq, operation_id, 'insert', NULL, timestamp, NULL, NULLIF(exchange, ''), NULL,
       price, NULL, operation
FROM kept
WHERE operation_id IS NULL
