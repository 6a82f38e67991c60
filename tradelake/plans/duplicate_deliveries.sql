SELECT min(seq) AS first_seq, key, count(*) AS copies, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch
FROM trade_messages
GROUP BY key, value
HAVING count(*) >= 2
