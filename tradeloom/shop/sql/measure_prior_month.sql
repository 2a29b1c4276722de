-- uses: completed_orders
WITH months AS (
    SELECT product_id, month_key, strftime(min(order_date) - INTERVAL 1 MONTH, '%Y-%m') AS prior_key,
        sum(net_sales) AS sales
    FROM completed_orders
    GROUP BY product_id, month_key
)
SELECT
    m.product_id,
    m.month_key,
    m.sales AS net_sales,
    p.sales AS net_sales_pm,
    (m.sales - p.sales) / nullif(p.sales, 0) AS net_sales_mom
FROM months m LEFT JOIN months p ON p.product_id = m.product_id AND p.month_key = m.prior_key
