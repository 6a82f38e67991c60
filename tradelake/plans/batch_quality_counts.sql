SELECT batch_id, n_messages, n_corrupt, n_trades, n_null_key,
       n_trades + CASE WHEN n_null_key > 0 THEN 1 ELSE 0 END AS n_deduped
FROM (
  SELECT batch_id,
         count(*) AS n_messages,
         count(*) FILTER (WHERE is_corrupt) AS n_corrupt,
         count(DISTINCT operation_id) FILTER (WHERE NOT is_corrupt) AS n_trades,
         count(*) FILTER (WHERE NOT is_corrupt AND operation_id IS NULL) AS n_null_key
  FROM decoded
  GROUP BY batch_id
) t
