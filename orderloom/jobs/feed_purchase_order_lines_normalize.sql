-- Purchase order lines: one per accepted record and outer package (array values split, index from 0).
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
chk AS (SELECT *,
  ((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) AS f_Supplier,
  ((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) AS f_UnitPackageId,
  ((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) AS f_LeadTimeDays,
  ((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) AS f_QuantityPerOuter,
  (CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'ARRAY' THEN (SELECT count(*) FROM range(CAST(coalesce(json_array_length(json_extract(rec, '$."OuterPackageId"')), 0) AS BIGINT)) t(k) WHERE ((CASE WHEN json_type(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']'), '$') WHEN json_type(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']'), '$') WHEN json_type(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']'), '$') WHEN json_type(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']') AS VARCHAR) END)) AS INTEGER) END) IS NULL)) > 0 ELSE ((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) END) AS f_OuterPackageId,
  ((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(18,3)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(18,3)) END) IS NULL) AS f_TaxRate,
  ((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(18,3)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(18,3)) END) IS NULL) AS f_TypicalWeightPerUnit,
  ((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) IS NULL) AS f_UnitPrice,
  ((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) IS NULL) AS f_RecommendedRetailPrice,
  ((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((CASE WHEN json_type(json_extract(rec, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OrderDate"'), '$') WHEN json_type(json_extract(rec, '$."OrderDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OrderDate"') AS VARCHAR) END) AS DATE) END) IS NULL) AS f_OrderDate,
  ((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((CASE WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."ExpectedDeliveryDate"'), '$') WHEN json_type(json_extract(rec, '$."ExpectedDeliveryDate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."ExpectedDeliveryDate"') AS VARCHAR) END) AS DATE) END) IS NULL) AS f_ExpectedDeliveryDate
FROM rec),
ok AS (SELECT * FROM chk WHERE NOT (f_Supplier OR f_UnitPackageId OR f_LeadTimeDays OR f_QuantityPerOuter OR f_OuterPackageId OR f_TaxRate OR f_TypicalWeightPerUnit OR f_UnitPrice OR f_RecommendedRetailPrice OR f_OrderDate OR f_ExpectedDeliveryDate)),
pk AS (
  SELECT ok.*, CAST(k AS INTEGER) AS package_index, json_extract(json_extract(rec, '$."OuterPackageId"'), '$[' || k || ']') AS package
  FROM ok, range(CAST(json_array_length(json_extract(rec, '$."OuterPackageId"')) AS BIGINT)) t(k)
  WHERE json_type(json_extract(rec, '$."OuterPackageId"')) = 'ARRAY' AND json_array_length(json_extract(rec, '$."OuterPackageId"')) > 0
  UNION ALL
  SELECT ok.*, 0, json_extract(rec, '$."OuterPackageId"') FROM ok WHERE json_type(json_extract(rec, '$."OuterPackageId"')) IS DISTINCT FROM 'ARRAY'
)
SELECT doc_id, record_index, package_index, (CASE WHEN regexp_matches((CASE WHEN json_type(package) = 'VARCHAR' THEN json_extract_string(package, '$') WHEN json_type(package) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(package AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(package) = 'VARCHAR' THEN json_extract_string(package, '$') WHEN json_type(package) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(package AS VARCHAR) END)) AS INTEGER) END) AS outer_package_id,
       substr((CASE WHEN json_type(json_extract(rec, '$."StockItemName"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."StockItemName"'), '$') END), 1, 100) AS stock_item_name,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) AS unit_price
FROM pk
