SELECT symbol, window_start, n_trades
FROM (
  SELECT symbol, date_trunc('minute', timestamp) AS window_start,
         count(DISTINCT operation_id) AS n_trades
  FROM decoded
  WHERE NOT is_corrupt AND timestamp IS NOT NULL AND symbol IS NOT NULL
    AND operation_id IS NOT NULL
  GROUP BY ALL
) t
WHERE n_trades >= 20
