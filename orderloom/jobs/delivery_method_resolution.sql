-- Every raw DeliveryMethod string of accepted records with its resolved id and record count.
WITH d AS (
  SELECT doc_id, min(received_at) AS received_at, arg_min(body, received_at) AS body
  FROM purchase_order_feed GROUP BY doc_id
),
p AS (SELECT doc_id, received_at, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM d),
r AS (
  SELECT doc_id, received_at, body,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.PurchaseOrders') = 'ARRAY' THEN json_extract(j, '$.PurchaseOrders')
         WHEN  json_type(j) = 'ARRAY' AND json_array_length(j) = 1 AND json_type(j, '$[0]') = 'OBJECT'
              AND json_type(j, '$[0].PurchaseOrders') = 'ARRAY' THEN json_extract(j, '$[0].PurchaseOrders') END AS recs
  FROM p
),
x AS (SELECT doc_id, received_at, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i
      FROM r WHERE recs IS NOT NULL AND json_array_length(recs) > 0),
rec AS (SELECT doc_id, received_at, CAST(i AS INTEGER) AS record_index, json_extract(recs, '$[' || i || ']') AS rec FROM x),
raw AS (SELECT CASE WHEN json_type(rec, '$.DeliveryMethod') = 'VARCHAR' THEN json_extract_string(rec, '$.DeliveryMethod') END AS raw_value FROM rec),
dm AS (SELECT lower(trim(delivery_method_name, ' 	
')) AS k, min(delivery_method_id) AS id FROM delivery_methods GROUP BY 1)
SELECT raw_value, dm.id AS delivery_method_id, CAST(count(*) AS BIGINT) AS records
FROM raw LEFT JOIN dm ON dm.k = lower(trim(raw_value, ' 	
'))
GROUP BY raw_value, dm.id
