WITH fields AS (
  SELECT k AS field, json_type(value::JSON -> k) AS t
  FROM trade_messages, unnest(json_keys(value::JSON)) AS u(k)
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
SELECT field,
       CASE WHEN count(*) FILTER (WHERE t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) > 0
              OR count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE t = 'DOUBLE') > 0 THEN 'double'
            ELSE 'bigint' END AS data_type,
       count(*) AS n_present
FROM fields
GROUP BY field
