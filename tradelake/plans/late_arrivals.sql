SELECT exchange, count(*) AS n_messages,
       count(*) FILTER (WHERE lag > 600) AS n_late,
       count(*) FILTER (WHERE lag > 86400) AS n_very_late,
       count(*) FILTER (WHERE lag < 0) AS n_future,
       max(lag) AS max_lag_seconds
FROM (
  SELECT exchange,
         CAST(floor((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000000.0) AS BIGINT) AS lag
  FROM decoded
  WHERE NOT is_corrupt AND timestamp IS NOT NULL
) t
GROUP BY exchange
