WITH one AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.cut, v.operation_id ORDER BY v.batch_id DESC, v.timestamp IS NOT NULL DESC, v.timestamp DESC, v.seq DESC NULLS LAST, v.price DESC, v.exchange DESC, v.operation DESC, v.person_name DESC, v.symbol DESC, v.currency DESC) AS rn
    FROM snapshots v
    WHERE v.cut IN (863, 1727) AND v.operation_id IS NOT NULL
  ) r
  WHERE rn = 1
),
old AS (SELECT * FROM one WHERE cut = 863),
new AS (SELECT * FROM one WHERE cut = 1727)
SELECT n.exchange,
       CASE WHEN o.operation_id IS NULL THEN 'added'
            WHEN n.person_name IS NOT DISTINCT FROM o.person_name
             AND n.symbol IS NOT DISTINCT FROM o.symbol
             AND n.timestamp IS NOT DISTINCT FROM o.timestamp
             AND n.exchange IS NOT DISTINCT FROM o.exchange
             AND n.currency IS NOT DISTINCT FROM o.currency
             AND n.price IS NOT DISTINCT FROM o.price
             AND n.operation IS NOT DISTINCT FROM o.operation THEN 'unchanged'
            ELSE 'changed' END AS status,
       count(*) AS n_trades
FROM new n LEFT JOIN old o USING (operation_id)
GROUP BY ALL
