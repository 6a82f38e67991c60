SELECT count(*) AS n_messages,
       coalesce(sum(strlen(value)), 0) AS total_bytes,
       CASE WHEN count(*) > 0 THEN sum(strlen(value)) / count(*) / 1024.0 END AS avg_kib
FROM trade_messages
