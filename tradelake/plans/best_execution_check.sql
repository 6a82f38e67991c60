WITH t AS (
  SELECT *, lower(exchange) AS venue FROM routed
  WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND timestamp IS NOT NULL AND price > 0
),
latest AS (
  SELECT a.symbol, a.timestamp, a.venue, max(b.timestamp) AS other_time
  FROM (SELECT DISTINCT symbol, timestamp, venue FROM t) a
  JOIN t b ON b.symbol = a.symbol AND b.venue <> a.venue AND b.timestamp < a.timestamp
          AND b.timestamp >= a.timestamp - INTERVAL 10 MINUTE
  GROUP BY ALL
),
rivals AS (
  SELECT l.*, min(b.price) AS low, max(b.price) AS high
  FROM latest l JOIN t b ON b.symbol = l.symbol AND b.timestamp = l.other_time AND b.venue <> l.venue
  GROUP BY ALL
)
SELECT t.operation_id, t.symbol, t.exchange, t.operation, t.timestamp, t.price, r.other_time,
       CASE operation WHEN 'purchase' THEN low ELSE high END AS other_price,
       CASE operation WHEN 'purchase' THEN (price - low) / low ELSE (high - price) / high END AS cost
FROM t JOIN rivals r USING (symbol, timestamp, venue)
