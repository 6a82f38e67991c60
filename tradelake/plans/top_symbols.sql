SELECT exchange, rank, symbol, n_trades, n_purchases, n_sales
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY exchange ORDER BY n_trades DESC, symbol) AS INT) AS rank
  FROM (
    SELECT exchange, symbol, count(*) AS n_trades,
           count(*) FILTER (WHERE operation = 'purchase') AS n_purchases,
           count(*) FILTER (WHERE operation = 'sale') AS n_sales
    FROM routed
    WHERE symbol IS NOT NULL
    GROUP BY exchange, symbol
  ) s
) r
WHERE rank <= 5
