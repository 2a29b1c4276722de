-- uses: snapshot_cells
WITH links (relation, parent) AS (
    VALUES
        ('orders.customer_id', 'customers.customer_id'),
        ('order_items.order_id', 'orders.order_id'),
        ('payments.order_id', 'orders.order_id'),
        ('reviews.order_id', 'orders.order_id'),
        ('order_items.product_id', 'products.product_id'),
        ('order_items.seller_id', 'sellers.seller_id'),
        ('products.product_category_name', 'category_translation.product_category_name'),
        ('customers.customer_zip_code_prefix', 'geolocation.geolocation_zip_code_prefix'),
        ('sellers.seller_zip_code_prefix', 'geolocation.geolocation_zip_code_prefix')
),
comparable AS (
    SELECT
        source_name || '.' || column_name AS name,
        CASE
            WHEN column_name <> 'seller_zip_code_prefix' THEN value
            WHEN regexp_full_match(value, '\d{1,9}') THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
        END AS key
    FROM snapshot_cells
),
children AS (
    SELECT
        relation,
        parent,
        count(c.key) AS child_rows,
        count(DISTINCT c.key) AS child_distinct,
        count(c.key) FILTER (p.key IS NULL) AS orphan_rows,
        count(DISTINCT c.key) FILTER (p.key IS NULL) AS orphan_distinct
    FROM links
    LEFT JOIN comparable c ON c.name = relation
    LEFT JOIN (SELECT DISTINCT * FROM comparable) p ON p.name = parent AND p.key = c.key
    GROUP BY relation, parent
)
SELECT c.* EXCLUDE (parent), count(p.key) AS parent_rows, count(DISTINCT p.key) AS parent_distinct
FROM children c LEFT JOIN comparable p ON p.name = c.parent
GROUP BY ALL
