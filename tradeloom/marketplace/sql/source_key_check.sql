-- uses: next_snapshot_cells
WITH keys (source_name, names) AS (
    VALUES
        ('customers', ['customer_id']), ('orders', ['order_id']), ('products', ['product_id']),
        ('sellers', ['seller_id']), ('category_translation', ['product_category_name']),
        ('order_items', ['order_id', 'order_item_id']), ('payments', ['order_id', 'payment_sequential']),
        ('reviews', ['review_id', 'order_id'])
),
keyed AS (
    SELECT source_name, row_id, list(value ORDER BY column_name) AS key, bool_or(value IS NULL) AS has_null
    FROM next_snapshot_cells JOIN keys USING (source_name)
    WHERE list_contains(names, column_name)
    GROUP BY source_name, row_id
),
counted AS (
    SELECT
        source_name,
        count(row_id) AS row_count,
        count(*) FILTER (has_null) AS null_key_rows,
        count(*) FILTER (NOT has_null AND copies > 1) AS duplicate_rows
    FROM keys
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY source_name, key) AS copies FROM keyed) USING (source_name)
    GROUP BY source_name
)
SELECT *, if(null_key_rows + duplicate_rows = 0, 'passed', 'failed') AS status FROM counted
UNION ALL
SELECT 'geolocation', count(*), 0, 0, 'not_required' FROM mk_geolocation
