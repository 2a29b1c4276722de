-- uses: product_scores, product_performance
WITH names AS (
    SELECT
        p.category,
        p.product_name,
        sum(s.hot_score * 100) / (count(*) * 100) AS hot,
        sum(s.opportunity_score * 100) / (count(*) * 100) AS opportunity,
        coalesce(sum(net_sales), 0) AS net_sales,
        sum(gross_profit * 100) / nullif(sum(net_sales * 100), 0) AS margin
    FROM shop_products p JOIN product_scores s USING (product_id) LEFT JOIN product_performance USING (product_id)
    GROUP BY ALL
),
winners AS (
    SELECT 'highlight' AS action, * FROM names
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY opportunity DESC, hot DESC, product_name) = 1
    UNION ALL
    SELECT 'invest', * FROM names WHERE opportunity >= 70
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY opportunity DESC, net_sales DESC, product_name) = 1
    UNION ALL
    SELECT 'watch', * FROM names WHERE opportunity < 70
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY hot DESC, opportunity DESC, product_name) = 1
    UNION ALL
    SELECT 'optimize', *
    FROM (SELECT * FROM names WHERE net_sales > 0
        QUALIFY rank() OVER (PARTITION BY category ORDER BY net_sales DESC) <= 10)
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY margin, net_sales DESC, product_name) = 1
)
SELECT category, * EXCLUDE (category) FROM winners
