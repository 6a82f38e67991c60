WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, operation_id
      ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, seq DESC) AS rn
    FROM decoded WHERE NOT is_corrupt) t
  WHERE rn = 1
),
first_seen AS (
  SELECT operation_id, min(b) AS first_batch FROM (
    SELECT operation_id, -1 AS b FROM trade_base WHERE operation_id IS NOT NULL
    UNION ALL
    SELECT operation_id, batch_id FROM kept WHERE operation_id IS NOT NULL) k
  GROUP BY operation_id
),
per_batch AS (
  SELECT k.batch_id,
         count(*) FILTER (WHERE k.operation_id IS NOT NULL AND f.first_batch < k.batch_id) AS n_updates,
         count(*) FILTER (WHERE k.operation_id IS NULL OR f.first_batch >= k.batch_id) AS n_inserts
  FROM kept k LEFT JOIN first_seen f ON k.operation_id = f.operation_id
  GROUP BY k.batch_id
)
SELECT batch_id, n_updates, n_inserts,
       (SELECT count(*) FROM trade_base) + sum(n_inserts) OVER (ORDER BY batch_id) AS bronze_rows
FROM per_batch
