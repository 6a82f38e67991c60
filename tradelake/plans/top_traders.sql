SELECT CAST(row_number() OVER (ORDER BY n_trades DESC, person_name) AS INT) AS rank,
       person_name, n_trades, n_symbols, total_price
FROM (
  SELECT person_name, count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols,
         coalesce(sum(price), 0) AS total_price
  FROM routed
  WHERE person_name IS NOT NULL
  GROUP BY person_name
) t
QUALIFY rank <= 10
