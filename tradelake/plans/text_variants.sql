WITH vals AS (
  SELECT symbol, exchange, operation FROM decoded WHERE NOT is_corrupt
  UNION ALL
  SELECT symbol, exchange, operation FROM trade_base
),
pairs AS (
  SELECT 'symbol' AS field, symbol AS value FROM vals
  UNION ALL SELECT 'exchange', exchange FROM vals
  UNION ALL SELECT 'operation', operation FROM vals
),
spellings AS (
  SELECT field, value, count(*) AS n FROM pairs
  WHERE value IS NOT NULL AND value <> ''
  GROUP BY field, value
)
SELECT field, norm, list_sort(list(value)) AS variants, sum(n) AS n_rows
FROM (SELECT *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS norm FROM spellings) s
GROUP BY field, norm
HAVING count(*) >= 2
