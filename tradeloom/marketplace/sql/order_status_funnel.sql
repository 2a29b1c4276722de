SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS month_key,
    CASE
        WHEN order_status = 'delivered' THEN 'realized'
        WHEN order_status = 'canceled' THEN 'canceled'
        WHEN order_status = 'unavailable' THEN 'unfulfilled'
        WHEN order_status IN ('shipped', 'invoiced', 'processing', 'approved', 'created') THEN 'in_flight'
        ELSE 'unknown'
    END AS realization_status,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(price), 0) AS placed_gmv_brl,
    orders / sum(orders) OVER (PARTITION BY month_key) AS order_share
FROM mk_orders LEFT JOIN mk_order_items USING (order_id)
GROUP BY month_key, realization_status
