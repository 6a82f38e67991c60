WITH ordered AS (
  SELECT *, lag(operation) OVER w AS before_side, lag(operation_id) OVER w AS previous_operation_id,
         lag(price) OVER w AS previous_price, lag(timestamp) OVER w AS before_time
  FROM routed
  WHERE person_name IS NOT NULL AND symbol IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY person_name, symbol ORDER BY timestamp, operation_id NULLS LAST, operation NULLS LAST, price NULLS LAST)
)
SELECT person_name, symbol, operation_id, operation, timestamp, price, previous_operation_id, previous_price,
       CAST(floor(epoch(timestamp) - epoch(before_time)) AS BIGINT) AS gap_seconds
FROM ordered
WHERE operation <> before_side AND timestamp - before_time <= INTERVAL 10 MINUTE
