-- uses: headline_figures, completed_orders, category_performance
WITH amounts (card, amount) AS (
    SELECT unnest(['gmv', 'net_sales', 'gross_profit', 'sales_gap']),
        unnest([gmv, net_sales, gross_profit, gmv - net_sales])
    FROM headline_figures
    UNION ALL SELECT 'ad_spend', coalesce(sum(spend), 0) FROM shop_ads
    UNION ALL SELECT 'attributed_revenue', coalesce(sum(attributed_revenue), 0) FROM shop_ads
),
months AS (SELECT month_key, sum(net_sales) AS sales FROM completed_orders GROUP BY month_key),
categories AS (SELECT * FROM category_performance WHERE net_sales > 0)
SELECT card, NULL AS subject, amount::DOUBLE AS value, round(amount::DECIMAL(22, 2) * 0.000001, 2) || 'M TWD' AS display
FROM amounts
UNION ALL
SELECT 'best_month', first(month_key ORDER BY sales DESC, month_key), max(sales), NULL FROM months
UNION ALL
SELECT 'invest_category', first(category ORDER BY net_sales DESC, category), max(net_sales), NULL FROM categories
UNION ALL
SELECT 'watch_category', first(category ORDER BY gross_margin, category), min(gross_margin), NULL FROM categories
