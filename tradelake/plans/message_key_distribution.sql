SELECT key, count(*) AS n_messages, coalesce(sum(strlen(value)), 0) AS total_bytes,
       count(*) / sum(count(*)) OVER () AS share, count(DISTINCT batch_id) AS n_batches
FROM trade_messages
GROUP BY key
