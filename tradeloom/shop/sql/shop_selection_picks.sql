-- uses: sliced_orders, product_scores
WITH orders AS (SELECT * FROM sliced_orders WHERE sold AND order_date BETWEEN DATE '2025-03-15' AND DATE '2025-09-20'),
totals AS (
    SELECT product_name, category, month_key, sum(net_sales) AS sales,
        sum((net_sales - cost) * 100) / nullif(sum(net_sales * 100), 0) AS margin
    FROM (SELECT *, strftime(order_date, '%Y-%m') AS month_key FROM orders)
    GROUP BY GROUPING SETS (product_name, category, month_key)
),
names AS (
    SELECT * FROM (
        SELECT product_name, sum(hot_score * 100) / (count(*) * 100) AS hot,
            sum(opportunity_score * 100) / (count(*) * 100) AS opportunity
        FROM shop_products p JOIN product_scores USING (product_id)
        WHERE p.category IN ('Skincare', 'Makeup', 'Hair Care')
        GROUP BY product_name
    ) LEFT JOIN totals USING (product_name)
),
channels AS (
    SELECT channel, sum(attributed_revenue * 100) / sum(spend * 100) AS roas,
        dense_rank() OVER (ORDER BY roas DESC) AS place
    FROM shop_ads
    WHERE ad_date BETWEEN DATE '2025-03-15' AND DATE '2025-09-20'
    GROUP BY channel
    HAVING sum(spend) <> 0
),
categories AS (SELECT * FROM totals WHERE category IS NOT NULL AND sales > 0),
top_sellers AS (SELECT * FROM names WHERE sales > 0 QUALIFY rank() OVER (ORDER BY sales DESC) <= 10)
SELECT 'top_sales' AS pick, product_name AS subject, dense_rank() OVER (ORDER BY sales DESC) AS pick_rank,
    sales::DOUBLE AS value
FROM names WHERE sales IS NOT NULL QUALIFY pick_rank <= 10
UNION ALL
SELECT 'top_opportunity', product_name, dense_rank() OVER (ORDER BY opportunity DESC) AS place, opportunity
FROM names QUALIFY place <= 10
UNION ALL (
    SELECT 'best_month', month_key, 1, sales FROM totals WHERE month_key IS NOT NULL ORDER BY sales DESC, 2 LIMIT 1
)
UNION ALL (SELECT 'invest_category', category, 1, sales FROM categories ORDER BY sales DESC, 2 LIMIT 1)
UNION ALL (SELECT 'watch_category', category, 1, margin FROM categories ORDER BY margin, 2 LIMIT 1)
UNION ALL (SELECT 'highlight', product_name, 1, opportunity FROM names ORDER BY 4 DESC, hot DESC, 2 LIMIT 1)
UNION ALL (
    SELECT 'invest', product_name, 1, opportunity FROM names WHERE opportunity >= 70
    ORDER BY 4 DESC, coalesce(sales, 0) DESC, 2 LIMIT 1
)
UNION ALL (
    SELECT 'watch', product_name, 1, hot FROM names WHERE opportunity < 70 ORDER BY 4 DESC, opportunity DESC, 2 LIMIT 1
)
UNION ALL (SELECT 'optimize', product_name, 1, margin FROM top_sellers ORDER BY margin, sales DESC, 2 LIMIT 1)
UNION ALL (SELECT 'increase_channel', channel, 1, roas FROM channels ORDER BY place, 2 LIMIT 1)
UNION ALL (SELECT 'watch_channel', channel, 1, roas FROM channels WHERE place = 2 ORDER BY 2 LIMIT 1)
UNION ALL (SELECT 'reduce_channel', channel, 1, roas FROM channels ORDER BY roas, 2 LIMIT 1)
