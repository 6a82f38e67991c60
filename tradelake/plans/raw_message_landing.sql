SELECT seq, shard, arrived_at, batch_id, key, value FROM trade_messages
