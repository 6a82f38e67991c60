WITH t AS (
  SELECT person_name, timestamp, symbol,
         CASE WHEN lag(timestamp) OVER (PARTITION BY person_name ORDER BY timestamp) IS NULL
                OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY person_name ORDER BY timestamp))
                   > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM routed
  WHERE person_name IS NOT NULL AND timestamp IS NOT NULL
),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY person_name ORDER BY timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM t
)
SELECT person_name, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols
FROM s
GROUP BY person_name, session
