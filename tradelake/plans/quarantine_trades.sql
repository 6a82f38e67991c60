SELECT seq, batch_id,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status,
       reason
FROM (
  SELECT seq, batch_id,
    CASE WHEN is_corrupt THEN 'corrupt'
         WHEN operation_id IS NULL THEN 'null_key'
         WHEN timestamp IS NULL THEN 'null_time'
         WHEN price IS NULL OR price <= 0 THEN 'bad_price'
         WHEN operation IS NULL OR operation NOT IN ('purchase', 'sale') THEN 'unknown_operation'
    END AS reason
  FROM decoded
) t
