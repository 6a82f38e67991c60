WITH timed AS (
  SELECT * FROM decoded WHERE NOT is_corrupt AND timestamp IS NOT NULL
),
marks AS (
  SELECT batch_id,
         max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
  FROM (SELECT batch_id, max(timestamp) AS batch_max FROM timed GROUP BY batch_id) b
)
SELECT exchange,
       make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000.0) AS BIGINT) * 300000000) AS window_start,
       count(*) AS n_messages, sum(price) AS total_price
FROM timed JOIN marks USING (batch_id)
WHERE watermark IS NULL OR timestamp > watermark
GROUP BY ALL
