-- Records per (key, JSON type) over accepted documents, and per expected key the records lacking it.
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
kv AS (SELECT doc_id, record_index, rec, unnest(json_keys(rec)) AS field_name FROM rec WHERE json_type(rec) = 'OBJECT'),
typed AS (SELECT field_name, json_type(rec, '$."' || field_name || '"') AS t FROM kv),
expected AS (SELECT rec, unnest(['StockItemName', 'Supplier', 'UnitPackageId', 'OuterPackageId', 'Brand', 'LeadTimeDays', 'QuantityPerOuter', 'TaxRate', 'UnitPrice', 'RecommendedRetailPrice', 'TypicalWeightPerUnit', 'CountryOfManufacture', 'Range', 'OrderDate', 'DeliveryMethod', 'ExpectedDeliveryDate', 'SupplierReference'])
             AS k FROM rec),
missing AS (
  SELECT k AS field_name, count(*) AS n FROM expected
  WHERE json_type(rec, '$."' || k || '"') IS NULL GROUP BY 1
)
SELECT field_name,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null' WHEN t = 'OBJECT' THEN 'object'
            WHEN t = 'ARRAY' THEN 'array' END AS json_type,
       CAST(count(*) AS BIGINT) AS records
FROM typed GROUP BY 1, 2
UNION ALL
SELECT field_name, 'missing', CAST(n AS BIGINT) FROM missing WHERE n > 0
