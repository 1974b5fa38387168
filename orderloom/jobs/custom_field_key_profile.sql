-- Items per (top-level key, JSON type) of custom_fields; null and unusable documents counted apart.
WITH s AS (
  SELECT stock_item_id, custom_fields,
         coalesce(json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT', false) AS ok
  FROM stock_items
),
kv AS (
  SELECT stock_item_id, unnest(json_keys(custom_fields)) AS field_key, custom_fields FROM s WHERE ok
),
typed AS (
  SELECT stock_item_id, field_key, json_type(custom_fields, '$."' || field_key || '"') AS t FROM kv
)
SELECT field_key,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null' WHEN t = 'OBJECT' THEN 'object'
            WHEN t = 'ARRAY' THEN 'array' END AS value_type,
       CAST(count(DISTINCT stock_item_id) AS BIGINT) AS items
FROM typed GROUP BY 1, 2
UNION ALL
SELECT NULL, CASE WHEN custom_fields IS NULL THEN 'absent' ELSE 'invalid' END, CAST(count(DISTINCT stock_item_id) AS BIGINT)
FROM s WHERE NOT ok GROUP BY 2
