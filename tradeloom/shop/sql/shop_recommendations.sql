-- uses: product_scores, product_performance, measure_segments
WITH names AS (
    SELECT
        p.product_name AS name,
        sum(s.hot_score * 100) / (count(*) * 100) AS hot,
        sum(s.opportunity_score * 100) / (count(*) * 100) AS opportunity,
        coalesce(sum(net_sales), 0) AS sales,
        sum(gross_profit * 100) / nullif(sum(net_sales * 100), 0) AS margin
    FROM shop_products p JOIN product_scores s USING (product_id) LEFT JOIN product_performance USING (product_id)
    GROUP BY ALL
),
top_sellers AS (SELECT * FROM names WHERE sales > 0 QUALIFY rank() OVER (ORDER BY sales DESC) <= 10),
channels AS (
    SELECT channel, sum(attributed_revenue * 100) / sum(spend * 100) AS roas,
        dense_rank() OVER (ORDER BY roas DESC) AS place
    FROM shop_ads
    GROUP BY channel
    HAVING sum(spend) <> 0
)
SELECT 'segment' AS topic, action, segment AS subject, 'registered_users' AS figure,
    sum(registered_users)::DOUBLE AS value
FROM measure_segments
WHERE average_frequency IS NOT NULL
GROUP BY action, segment
UNION ALL (
    SELECT 'product', 'highlight', name, 'opportunity', opportunity FROM names
    ORDER BY opportunity DESC, hot DESC, name LIMIT 1
)
UNION ALL (
    SELECT 'product', 'invest', name, 'opportunity', opportunity FROM names WHERE opportunity >= 70
    ORDER BY opportunity DESC, sales DESC, name LIMIT 1
)
UNION ALL (
    SELECT 'product', 'watch', name, 'hot', hot FROM names WHERE opportunity < 70
    ORDER BY hot DESC, opportunity DESC, name LIMIT 1
)
UNION ALL (SELECT 'product', 'optimize', name, 'margin', margin FROM top_sellers
    ORDER BY margin, sales DESC, name LIMIT 1)
UNION ALL (SELECT 'channel', 'increase', channel, 'roas', roas FROM channels ORDER BY place, channel LIMIT 1)
UNION ALL (SELECT 'channel', 'watch', channel, 'roas', roas FROM channels WHERE place = 2 ORDER BY channel LIMIT 1)
UNION ALL (SELECT 'channel', 'reduce', channel, 'roas', roas FROM channels ORDER BY roas, channel LIMIT 1)
