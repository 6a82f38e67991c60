WITH daily AS (
  SELECT exchange, operation AS side, CAST(timestamp AS DATE) AS day, count(*) AS n_trades,
         sum(price) AS total_price, avg(price) AS mean_price
  FROM routed
  WHERE timestamp IS NOT NULL
  GROUP BY ALL
)
SELECT exchange, side, day, n_trades, total_price, mean_price,
       avg(n_trades) OVER (PARTITION BY exchange, side ORDER BY day
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_mean_count
FROM daily
