SELECT symbol, n_purchases, n_sales,
       (n_purchases - n_sales) / (n_purchases + n_sales) AS imbalance
FROM (
  SELECT symbol, count(*) FILTER (WHERE operation = 'purchase') AS n_purchases,
         count(*) FILTER (WHERE operation = 'sale') AS n_sales
  FROM routed
  WHERE symbol IS NOT NULL
  GROUP BY symbol
) s
