WITH snap AS (
  SELECT operation, exchange FROM snapshots WHERE cut IN (575, 1151, 1727)
),
app AS (
  SELECT operation AS side, exchange, count(*) AS count_append FROM snap
  WHERE operation IN ('sale', 'purchase') GROUP BY ALL
),
ref AS (
  SELECT operation AS side, exchange, count(*) AS count_refresh FROM routed GROUP BY ALL
)
SELECT coalesce(a.side, r.side) AS side, coalesce(a.exchange, r.exchange) AS exchange,
       coalesce(a.count_append, 0) AS count_append, coalesce(r.count_refresh, 0) AS count_refresh,
       CASE WHEN coalesce(r.count_refresh, 0) > 0
            THEN coalesce(a.count_append, 0) / r.count_refresh END AS inflation
FROM app a FULL JOIN ref r ON a.side = r.side AND a.exchange IS NOT DISTINCT FROM r.exchange
