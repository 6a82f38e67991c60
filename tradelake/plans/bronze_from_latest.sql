WITH ranked AS (
  SELECT v.*,
    row_number() OVER (
      PARTITION BY v.operation_id, CASE WHEN v.operation_id IS NULL THEN v.batch_id END
      ORDER BY v.batch_id DESC, v.timestamp IS NOT NULL DESC, v.timestamp DESC, v.seq DESC NULLS LAST, v.price DESC, v.exchange DESC, v.operation DESC, v.person_name DESC, v.symbol DESC, v.currency DESC) AS rn,
    count(*) FILTER (WHERE v.batch_id = -1) OVER (PARTITION BY v.operation_id) AS n_base,
    count(*) FILTER (WHERE v.batch_id >= 0) OVER (PARTITION BY v.operation_id) AS n_changes
  FROM versions v
  WHERE v.batch_id = -1
     OR v.seq IN (SELECT seq FROM trade_messages WHERE arrived_at >= TIMESTAMPTZ '2025-03-04 00:00:00+00')
)
SELECT operation_id, person_name, symbol, timestamp, NULLIF(exchange, '') AS exchange, currency,
       price, operation
FROM ranked,
LATERAL (SELECT * FROM range(CASE WHEN operation_id IS NOT NULL AND n_changes > 0
                                  THEN greatest(n_base, 1) ELSE 1 END)) AS copies(i)
WHERE (operation_id IS NOT NULL AND n_changes > 0 AND rn = 1)
   OR (operation_id IS NOT NULL AND n_changes = 0)
   OR (operation_id IS NULL AND batch_id >= 0 AND rn = 1)
   OR (operation_id IS NULL AND batch_id = -1)
