SELECT operation_id, count(*) AS n_messages, count(DISTINCT batch_id) AS n_batches,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(DISTINCT price) AS n_prices,
       operation_id IN (SELECT operation_id FROM trade_base WHERE operation_id IS NOT NULL) AS in_base
FROM decoded
WHERE NOT is_corrupt AND operation_id IS NOT NULL
GROUP BY operation_id
