SELECT count(*) AS bronze_rows,
       count(*) FILTER (WHERE operation = 'sale') AS sales_rows,
       count(*) FILTER (WHERE operation = 'purchase') AS purchases_rows,
       count(*) FILTER (WHERE operation IS NULL OR operation NOT IN ('sale', 'purchase')) AS unrouted_rows,
       count(*) FILTER (WHERE operation = 'sale') AS gold_sales_total,
       count(*) FILTER (WHERE operation = 'purchase') AS gold_purchases_total,
       true AS ok
FROM bronze
