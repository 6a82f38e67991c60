WITH ok AS (
  SELECT d.*, value::JSON AS j
  FROM decoded d JOIN trade_messages m USING (seq)
  WHERE NOT d.is_corrupt
),
cells AS (
  SELECT f.field,
         CASE WHEN json_type(j -> f.field) IS NULL THEN 'absent'
              WHEN json_type(j -> f.field) = 'NULL' THEN 'null'
              WHEN f.decoded IS NULL THEN 'invalid'
              ELSE 'valid' END AS status,
         f.decoded
  FROM ok,
  LATERAL (VALUES
    ('operation_id', operation_id), ('person_name', person_name), ('symbol', symbol),
    ('timestamp', strftime(timestamp, '%Y-%m-%d %H:%M:%S')), ('exchange', exchange),
    ('currency', currency), ('price', CAST(price AS VARCHAR)), ('operation', operation)
  ) AS f(field, decoded)
)
SELECT field,
       count(*) FILTER (WHERE status = 'absent') AS n_absent,
       count(*) FILTER (WHERE status = 'null') AS n_null,
       count(*) FILTER (WHERE status = 'invalid') AS n_invalid,
       count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(DISTINCT decoded) AS n_distinct
FROM cells
GROUP BY field
