WITH objs AS (
  SELECT seq, json_keys(value::JSON) AS keys
  FROM trade_messages
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
wire AS (
  SELECT ['operation_id', 'person_name', 'symbol', 'timestamp', 'exchange', 'currency', 'price',
          'operation'] AS names
)
SELECT seq, missing, extra
FROM (
  SELECT seq,
         list_sort(list_filter(names, lambda x: NOT list_contains(keys, x))) AS missing,
         list_sort(list_distinct(list_filter(keys, lambda x: NOT list_contains(names, x)))) AS extra
  FROM objs, wire
) t
WHERE len(missing) > 0 OR len(extra) > 0
