WITH keyed AS (SELECT * FROM versions WHERE operation_id IS NOT NULL),
a AS (
  SELECT operation_id, batch_id, seq, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY operation_id
      ORDER BY batch_id DESC, timestamp IS NOT NULL DESC, timestamp DESC, seq DESC NULLS LAST, price DESC, exchange DESC, operation DESC, person_name DESC, symbol DESC, currency DESC) AS rn
    FROM keyed) x WHERE rn = 1
),
e AS (
  SELECT operation_id, batch_id, seq, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY operation_id
      ORDER BY timestamp IS NOT NULL DESC, timestamp DESC, batch_id DESC, seq DESC NULLS LAST, price DESC, exchange DESC, operation DESC, person_name DESC, symbol DESC, currency DESC) AS rn
    FROM keyed) x WHERE rn = 1
)
SELECT a.operation_id, a.seq AS arrival_seq, e.seq AS event_time_seq,
       a.timestamp AS arrival_timestamp, e.timestamp AS event_time_timestamp
FROM a JOIN e USING (operation_id)
WHERE a.batch_id IS DISTINCT FROM e.batch_id OR a.seq IS DISTINCT FROM e.seq
