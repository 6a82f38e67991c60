SELECT exchange, n_sales, n_purchases,
       n_sales / nullif(sum(n_sales) OVER (), 0) AS sales_share,
       n_purchases / nullif(sum(n_purchases) OVER (), 0) AS purchases_share
FROM (
  SELECT exchange, count(*) FILTER (WHERE operation = 'sale') AS n_sales,
         count(*) FILTER (WHERE operation = 'purchase') AS n_purchases
  FROM routed
  GROUP BY exchange
)
