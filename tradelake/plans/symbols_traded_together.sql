WITH t AS (
  SELECT person_name, timestamp, symbol,
         coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY person_name ORDER BY timestamp)) > 1800000000, true) AS starts
  FROM routed
  WHERE person_name IS NOT NULL AND timestamp IS NOT NULL
),
held AS (
  SELECT DISTINCT person_name, session, symbol
  FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY person_name ORDER BY timestamp
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM t)
),
n AS (SELECT symbol, count(*) AS sessions FROM held GROUP BY symbol)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT a.person_name) AS n_traders, count(*) AS n_sessions,
       count(*) * (SELECT count(DISTINCT (person_name, session)) FROM held) / any_value(na.sessions) / any_value(nb.sessions) AS lift
FROM held a
JOIN held b ON a.person_name = b.person_name AND a.session = b.session AND a.symbol < b.symbol
JOIN n na ON na.symbol = a.symbol
JOIN n nb ON nb.symbol = b.symbol
GROUP BY ALL
HAVING count(DISTINCT a.person_name) >= 5
