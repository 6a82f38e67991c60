WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, operation_id
      ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, seq DESC) AS rn
    FROM decoded WHERE NOT is_corrupt) t
  WHERE rn = 1
),
vers AS (
  SELECT operation_id, -1 AS batch_id, NULLIF(exchange, '') AS exchange, operation
  FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY operation_id
      ORDER BY timestamp IS NOT NULL DESC, timestamp DESC,
        nullif(exchange, '') DESC NULLS LAST, operation DESC NULLS LAST) AS brn
    FROM trade_base WHERE operation_id IS NOT NULL) b
  WHERE brn = 1
  ) base_rep
  UNION ALL
  SELECT operation_id, batch_id, NULLIF(exchange, ''), operation
  FROM kept WHERE operation_id IS NOT NULL
),
steps AS (
  SELECT *,
    lag(batch_id) OVER w AS prev_b,
    lag(exchange) OVER w AS prev_exchange,
    lag(operation) OVER w AS prev_operation
  FROM vers
  WINDOW w AS (PARTITION BY operation_id ORDER BY batch_id)
)
SELECT operation_id, count(*) AS n_versions,
       count(*) FILTER (WHERE prev_b IS NOT NULL AND exchange IS DISTINCT FROM prev_exchange) AS n_exchange_changes,
       count(*) FILTER (WHERE prev_b IS NOT NULL AND operation IS DISTINCT FROM prev_operation) AS n_side_changes,
       first(exchange ORDER BY batch_id) AS first_exchange,
       last(exchange ORDER BY batch_id) AS last_exchange
FROM steps
GROUP BY operation_id
HAVING n_exchange_changes > 0 OR n_side_changes > 0
