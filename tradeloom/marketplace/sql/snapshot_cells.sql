-- Every value of the nine sources as text, one row each.
-- uses: seller_records, translation_records
WITH documents AS (
    SELECT 'orders' AS source_name, to_json(t) AS document FROM mk_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM mk_order_items t
    UNION ALL SELECT 'payments', to_json(t) FROM mk_payments t
    UNION ALL SELECT 'reviews', to_json(t) FROM mk_reviews t
    UNION ALL SELECT 'customers', to_json(t) FROM mk_customers t
    UNION ALL SELECT 'products', to_json(t) FROM mk_products t
    UNION ALL SELECT 'geolocation', to_json(t) FROM mk_geolocation t
    UNION ALL SELECT 'sellers', to_json(t) FROM (SELECT * EXCLUDE (file_id, record_number) FROM seller_records) t
    UNION ALL
    SELECT 'category_translation', to_json(t)
    FROM (SELECT * EXCLUDE (file_id, record_number) FROM translation_records) t
),
named AS (
    SELECT *, unnest(json_keys(document)) AS column_name FROM (SELECT *, row_number() OVER () AS row_id FROM documents)
)
SELECT
    source_name,
    CAST(row_id AS VARCHAR) AS row_id,
    column_name,
    CASE WHEN CAST(json_extract(document, column_name) AS VARCHAR) = '-0.0' THEN '0.0'
        ELSE json_extract_string(document, column_name) END AS value
FROM named
