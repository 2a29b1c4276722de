WITH placed AS (
    SELECT
        o.*,
        year(order_date) || '-Q' || quarter(order_date) AS quarter_key,
        level,
        if(level IN ('cell', 'category'), coalesce(category, '(blank)'), '(all)') AS category,
        if(level IN ('cell', 'region'), coalesce(region, '(blank)'), '(all)') AS region,
        status = 'completed' AS sold
    FROM (SELECT *, unnest(['cell', 'category', 'region', 'total']) AS level FROM shop_orders) o
    LEFT JOIN shop_products USING (product_id)
    LEFT JOIN shop_users USING (user_id)
),
cells AS (
    SELECT
        quarter_key,
        level,
        category,
        region,
        sum(if(sold OR status = 'refunded', gross_amount, 0)) AS gmv,
        sum(if(sold, net_sales, 0)) AS net_sales,
        count(*) FILTER (sold) AS completed_orders,
        sum(if(sold, net_sales - cost, 0)) AS gross_profit,
        gross_profit / nullif(sum(net_sales) FILTER (sold), 0) AS gross_margin,
        avg(net_sales) FILTER (sold) AS aov,
        count(DISTINCT user_id) FILTER (sold) AS purchasing_users
    FROM placed
    GROUP BY quarter_key, level, category, region
)
SELECT *, (SELECT count(*) FROM shop_users u WHERE c.region IN ('(all)', coalesce(u.region, '(blank)')))
    AS registered_users
FROM cells c
