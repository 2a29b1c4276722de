-- uses: headline_figures
WITH figures AS (
    SELECT
        *,
        (SELECT coalesce(sum(net_sales), 0) FROM shop_orders) AS any_sales,
        (SELECT coalesce(sum(net_sales - cost), 0) FROM shop_orders) AS any_profit
    FROM headline_figures
),
pairs AS (
    SELECT
        unnest(['gmv', 'net_sales', 'orders', 'gross_profit', 'ctr', 'cvr', 'roas']) AS metric,
        unnest([gmv, net_sales, orders, gross_profit, ctr, cvr, roas]) AS reported_value,
        unnest([gmv, any_sales, orders, any_profit, ctr, cvr, roas]) AS control_value
    FROM figures
)
SELECT *, if(abs(reported_value - control_value) > 0.02 + 1e-9 * abs(reported_value), 'failed', 'passed') AS status
FROM pairs
