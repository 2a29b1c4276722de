WITH months AS (
    SELECT
        strftime(order_date, '%Y-%m') AS month_key,
        sum(if(status IN ('completed', 'refunded'), gross_amount, 0)) AS gmv,
        count(*) FILTER (status = 'completed') AS orders,
        count(DISTINCT user_id) FILTER (status = 'completed') AS users,
        sum(if(status = 'completed', net_sales, 0)) AS net_sales,
        sum(if(status = 'completed', cost, 0)) AS cost
    FROM shop_orders
    GROUP BY month_key
)
SELECT
    *,
    net_sales - cost AS gross_profit,
    gross_profit / nullif(net_sales, 0) AS gross_margin,
    net_sales / nullif(orders, 0) AS aov,
    lag(net_sales) OVER (ORDER BY month_key) AS prior_net_sales,
    (net_sales - prior_net_sales) / nullif(prior_net_sales, 0) AS mom_net_sales
FROM months
