-- Typed purchase order headers by the declared paths (object root only); empty when any value does not convert.
WITH d AS (
  SELECT doc_id, min(received_at) AS received_at, arg_min(body, received_at) AS body
  FROM purchase_order_feed GROUP BY doc_id
),
p AS (SELECT doc_id, received_at, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM d),
r AS (
  SELECT doc_id, received_at, body,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.PurchaseOrders') = 'ARRAY' THEN json_extract(j, '$.PurchaseOrders')
         WHEN FALSE AND json_type(j) = 'ARRAY' AND json_array_length(j) = 1 AND json_type(j, '$[0]') = 'OBJECT'
              AND json_type(j, '$[0].PurchaseOrders') = 'ARRAY' THEN json_extract(j, '$[0].PurchaseOrders') END AS recs
  FROM p
),
x AS (SELECT doc_id, received_at, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i
      FROM r WHERE recs IS NOT NULL AND json_array_length(recs) > 0),
rec AS (SELECT doc_id, received_at, CAST(i AS INTEGER) AS record_index, json_extract(recs, '$[' || i || ']') AS rec FROM x),
typed AS (SELECT doc_id, record_index,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END)) AS INTEGER) END) AS supplier_id,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END) AS DATE) END) AS order_date,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END) AS DATE) END) AS expected_delivery_date,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."DeliveryMethodID"'), '$') WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."DeliveryMethodID"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."DeliveryMethodID"'), '$') WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."DeliveryMethodID"') AS VARCHAR) END)) AS INTEGER) END) AS delivery_method_id,
       substr((CASE WHEN json_type(json_extract(rec, '$."SupplierReference"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."SupplierReference"'), '$') WHEN json_type(json_extract(rec, '$."SupplierReference"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."SupplierReference"') AS VARCHAR) END), 1, 20) AS supplier_reference,
       (((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END) AS DATE) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END) AS DATE) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."DeliveryMethodID"'), '$') WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."DeliveryMethodID"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."DeliveryMethodID"'), '$') WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."DeliveryMethodID"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."DeliveryMethodID"'), '$') WHEN json_type(json_extract(rec, '$."DeliveryMethodID"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."DeliveryMethodID"') AS VARCHAR) END)) AS INTEGER) END) IS NULL)) AS failed
FROM rec)
SELECT * EXCLUDE (failed) FROM typed WHERE NOT EXISTS (SELECT 1 FROM typed WHERE failed)
