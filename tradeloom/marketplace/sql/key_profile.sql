-- uses: snapshot_cells
WITH candidates (source_name, key_columns) AS (
    VALUES
        ('customers', 'customer_id'), ('customers', 'customer_unique_id'),
        ('geolocation', 'geolocation_zip_code_prefix'),
        ('geolocation', 'geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state'),
        ('order_items', 'order_id,order_item_id'), ('payments', 'order_id,payment_sequential'),
        ('reviews', 'review_id'), ('reviews', 'order_id'), ('reviews', 'review_id,order_id'),
        ('orders', 'order_id'), ('orders', 'customer_id'), ('products', 'product_id'), ('sellers', 'seller_id'),
        ('category_translation', 'product_category_name'), ('category_translation', 'product_category_name_english')
),
keyed AS (
    SELECT source_name, key_columns, list(value ORDER BY column_name) AS key, bool_or(value IS NULL) AS has_null
    FROM snapshot_cells JOIN candidates USING (source_name)
    WHERE list_contains(string_split(key_columns, ','), column_name)
    GROUP BY source_name, key_columns, row_id
)
SELECT
    source_name,
    key_columns,
    count(DISTINCT key) AS distinct_keys,
    count(*) FILTER (has_null) AS missing_rows,
    count(key) - distinct_keys AS duplicate_excess,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    missing_rows + duplicate_excess = 0 AS unique_non_null
FROM candidates
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY source_name, key_columns, key) AS copies FROM keyed)
    USING (source_name, key_columns)
GROUP BY source_name, key_columns
