-- uses: next_snapshot_cells
WITH links (child, name, parent) AS (
    VALUES
        ('orders', 'customer_id', 'customers'), ('order_items', 'product_id', 'products'),
        ('order_items', 'seller_id', 'sellers'), ('order_items', 'order_id', 'orders'),
        ('payments', 'order_id', 'orders'), ('reviews', 'order_id', 'orders')
),
children AS (
    SELECT child || '.' || name AS relation, c.row_id, c.value, c.value IS NOT NULL AND p.value IS NULL AS is_orphan
    FROM links
    LEFT JOIN next_snapshot_cells c ON c.source_name = child AND c.column_name = name
    LEFT JOIN (SELECT DISTINCT source_name, column_name, value FROM next_snapshot_cells) p
        ON p.source_name = parent AND p.column_name = name AND p.value = c.value
)
SELECT
    relation,
    count(row_id) AS child_rows,
    count(row_id) - count(value) AS null_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    array_to_string(list_sort(list(DISTINCT value) FILTER (is_orphan))[:5], ',') AS sample_keys,
    if(null_rows + orphan_rows = 0, 'passed', 'failed') AS status
FROM children
GROUP BY relation
