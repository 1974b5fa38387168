-- Typed stock item rows by the declared paths (object root only); empty when any value does not convert.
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
       substr((CASE WHEN json_type(json_extract(rec, '$."StockItemName"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."StockItemName"'), '$') WHEN json_type(json_extract(rec, '$."StockItemName"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."StockItemName"') AS VARCHAR) END), 1, 100) AS stock_item_name,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END)) AS INTEGER) END) AS supplier_id,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END)) AS INTEGER) END) AS unit_package_id,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END)) AS INTEGER) END) AS outer_package_id,
       substr((CASE WHEN json_type(json_extract(rec, '$."Brand"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Brand"'), '$') WHEN json_type(json_extract(rec, '$."Brand"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Brand"') AS VARCHAR) END), 1, 50) AS brand,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END)) AS INTEGER) END) AS lead_time_days,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END)) AS INTEGER) END) AS quantity_per_outer,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(18,3)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(18,3)) END) AS tax_rate,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) AS unit_price,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) AS recommended_retail_price,
       (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(18,3)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(18,3)) END) AS typical_weight_per_unit,
       (CASE WHEN json_type(json_extract(rec, '$."CountryOfManufacture"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."CountryOfManufacture"'), '$') WHEN json_type(json_extract(rec, '$."CountryOfManufacture"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."CountryOfManufacture"') AS VARCHAR) END) AS country_of_manufacture,
       (CASE WHEN json_type(json_extract(rec, '$."Range"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Range"'), '$') WHEN json_type(json_extract(rec, '$."Range"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Range"') AS VARCHAR) END) AS item_range,
       (((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."Supplier"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."Supplier"'), '$') WHEN json_type(json_extract(rec, '$."Supplier"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."Supplier"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPackageId"'), '$') WHEN json_type(json_extract(rec, '$."UnitPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPackageId"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."OuterPackageId"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."OuterPackageId"'), '$') WHEN json_type(json_extract(rec, '$."OuterPackageId"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."OuterPackageId"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."LeadTimeDays"'), '$') WHEN json_type(json_extract(rec, '$."LeadTimeDays"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."LeadTimeDays"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."QuantityPerOuter"'), '$') WHEN json_type(json_extract(rec, '$."QuantityPerOuter"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."QuantityPerOuter"') AS VARCHAR) END)) AS INTEGER) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(18,3)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TaxRate"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TaxRate"'), '$') WHEN json_type(json_extract(rec, '$."TaxRate"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TaxRate"') AS VARCHAR) END)) AS DECIMAL(18,3)) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."UnitPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."UnitPrice"'), '$') WHEN json_type(json_extract(rec, '$."UnitPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."UnitPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."RecommendedRetailPrice"'), '$') WHEN json_type(json_extract(rec, '$."RecommendedRetailPrice"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."RecommendedRetailPrice"') AS VARCHAR) END)) AS DECIMAL(18,2)) END) IS NULL) OR ((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END) IS NOT NULL AND (CASE WHEN regexp_matches((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') AND CAST(TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(18,3)) AS DECIMAL(38,18)) = TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(38,18)) THEN TRY_CAST(trim((CASE WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) = 'VARCHAR' THEN json_extract_string(json_extract(rec, '$."TypicalWeightPerUnit"'), '$') WHEN json_type(json_extract(rec, '$."TypicalWeightPerUnit"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$."TypicalWeightPerUnit"') AS VARCHAR) END)) AS DECIMAL(18,3)) END) IS NULL)) AS failed
FROM rec)
SELECT * EXCLUDE (failed) FROM typed WHERE NOT EXISTS (SELECT 1 FROM typed WHERE failed)
