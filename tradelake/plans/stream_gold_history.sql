WITH cuts AS (SELECT DISTINCT batch_id AS cut FROM decoded WHERE NOT is_corrupt),
ranked AS (
  SELECT c.cut, v.*,
    row_number() OVER (
      PARTITION BY c.cut, v.operation_id, CASE WHEN v.operation_id IS NULL THEN v.batch_id END
      ORDER BY v.batch_id DESC, v.timestamp IS NOT NULL DESC, v.timestamp DESC, v.seq DESC NULLS LAST, v.price DESC, v.exchange DESC, v.operation DESC, v.person_name DESC, v.symbol DESC, v.currency DESC) AS rn,
    count(*) FILTER (WHERE v.batch_id = -1) OVER (PARTITION BY c.cut, v.operation_id) AS n_base,
    count(*) FILTER (WHERE v.batch_id >= 0) OVER (PARTITION BY c.cut, v.operation_id) AS n_changes
  FROM versions v JOIN cuts c ON v.batch_id <= c.cut
),
alive AS (
  SELECT cut, operation,
         CASE WHEN operation_id IS NOT NULL AND n_changes > 0 THEN greatest(n_base, 1) ELSE 1 END AS w
  FROM ranked
  WHERE (operation_id IS NOT NULL AND n_changes > 0 AND rn = 1)
   OR (operation_id IS NOT NULL AND n_changes = 0)
   OR (operation_id IS NULL AND batch_id >= 0 AND rn = 1)
   OR (operation_id IS NULL AND batch_id = -1)
)
SELECT cut AS batch_id,
       CAST(coalesce(sum(w) FILTER (WHERE operation = 'sale'), 0) AS BIGINT) AS n_sales,
       CAST(coalesce(sum(w) FILTER (WHERE operation = 'purchase'), 0) AS BIGINT) AS n_purchases,
       CAST(coalesce(sum(w) FILTER (WHERE operation IS NULL OR operation NOT IN ('sale', 'purchase')), 0) AS BIGINT) AS n_unrouted
FROM alive
GROUP BY cut
