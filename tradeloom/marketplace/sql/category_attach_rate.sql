WITH items AS (
    SELECT order_id, coalesce(product_category_name, '__missing__') AS category, price
    FROM mk_order_items JOIN mk_products USING (product_id) JOIN mk_orders USING (order_id)
    WHERE order_status = 'delivered'
),
sizes AS (SELECT category, count(DISTINCT order_id) AS orders FROM items GROUP BY category)
SELECT
    held.category AS category_id,
    added.category AS attached_category_id,
    count(DISTINCT order_id) AS shared_orders,
    own.orders AS category_orders,
    shared_orders / own.orders AS attach_rate,
    attach_rate / (other.orders / (SELECT count(DISTINCT order_id) FROM items)) AS lift,
    sum(price) AS attached_gmv_brl
FROM (SELECT DISTINCT order_id, category FROM items) held
JOIN items added USING (order_id)
JOIN sizes own ON own.category = held.category
JOIN sizes other ON other.category = added.category
WHERE held.category <> added.category
GROUP BY held.category, added.category, own.orders, other.orders
