WITH t AS (SELECT * FROM routed WHERE symbol IS NOT NULL AND price IS NOT NULL),
stats AS (
  SELECT symbol, avg(price) AS mean_price, stddev_samp(price) AS stddev_price
  FROM t GROUP BY symbol
)
SELECT t.operation_id, t.symbol, t.price, s.mean_price, s.stddev_price,
       (t.price - s.mean_price) / s.stddev_price AS z_score
FROM t JOIN stats s USING (symbol)
WHERE s.stddev_price > 0 AND abs(t.price - s.mean_price) > 3 * s.stddev_price
