WITH items AS (
    SELECT *, coalesce(product_category_name, '__missing__') AS category_id
    FROM mk_order_items JOIN mk_products USING (product_id) JOIN mk_orders USING (order_id)
    WHERE order_status = 'delivered'
),
members AS (
    SELECT category_id, 'product' AS dimension, product_id AS id, sum(price) AS sales FROM items GROUP BY ALL
    UNION ALL
    SELECT category_id, 'seller', seller_id, sum(price) FROM items GROUP BY ALL
),
placed AS (
    SELECT
        *,
        row_number() OVER leading_first AS place,
        sum(sales) OVER leading_first AS so_far,
        sum(sales) OVER (PARTITION BY category_id, dimension) AS total
    FROM members
    WINDOW leading_first AS (PARTITION BY category_id, dimension ORDER BY sales DESC, id)
)
SELECT
    category_id,
    dimension,
    count(*) AS members,
    total AS merchandise_gmv_brl,
    arg_min(id, place) AS top_member_id,
    if(total > 0, max(sales) / total, NULL) AS top_member_share,
    if(total > 0, sum(sales) FILTER (place <= 10) / total, NULL) AS top_ten_share,
    if(total > 0, min(place) FILTER (so_far >= 0.8 * total), NULL) AS members_for_80_percent
FROM placed
GROUP BY category_id, dimension, total
