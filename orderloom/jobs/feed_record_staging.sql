-- One row per record of every accepted document, earliest receipt, record as compact JSON text with
-- its top-level keys in sorted order.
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
rec AS (SELECT doc_id, received_at, CAST(i AS INTEGER) AS record_index, json_extract(recs, '$[' || i || ']') AS rec FROM x)
SELECT doc_id, received_at, record_index,
       CASE WHEN json_type(rec) = 'OBJECT' THEN
         (SELECT '{' || string_agg(to_json(k) || ':' || CAST(json_extract(rec, '$."' || k || '"') AS VARCHAR), ',' ORDER BY k) || '}'
          FROM (SELECT unnest(json_keys(rec)) AS k))
       ELSE CAST(rec AS VARCHAR) END AS record
FROM rec
