-- The exact figures that the buyer sketches estimate.
-- uses: completed_orders
SELECT category, period, count(*) AS orders, count(DISTINCT user_id) AS buyers
FROM (
    SELECT *, unnest([month_key, year(order_date) || '-Q' || quarter(order_date), year(order_date)::VARCHAR]) AS period
    FROM completed_orders
)
JOIN shop_products USING (product_id)
GROUP BY category, period
