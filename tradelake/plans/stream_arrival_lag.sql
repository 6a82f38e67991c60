SELECT batch_id, count(*) AS n_messages, avg(lag) AS mean_lag_seconds,
       max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag < 0) AS n_future,
       count(*) FILTER (WHERE lag > 600) AS n_late
FROM (
  SELECT batch_id,
         CAST(floor((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000000.0) AS BIGINT) AS lag
  FROM decoded
  WHERE NOT is_corrupt AND timestamp IS NOT NULL
) t
GROUP BY batch_id
