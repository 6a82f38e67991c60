SELECT
  seq,
  batch_id,
  arrived_at,
  key,
  j IS NULL AS is_corrupt,
  j ->> 'operation_id' AS operation_id,
  j ->> 'person_name' AS person_name,
  j ->> 'symbol' AS symbol,
  CASE WHEN regexp_full_match(j ->> 'timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(j ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS timestamp,
  j ->> 'exchange' AS exchange,
  j ->> 'currency' AS currency,
  CASE WHEN json_type(j -> 'price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         OR json_type(j -> 'price') = 'VARCHAR' AND regexp_full_match(j ->> 'price', '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(j ->> 'price' AS DOUBLE) END AS price,
  j ->> 'operation' AS operation
FROM (
  SELECT *,
    CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM trade_messages
) m
