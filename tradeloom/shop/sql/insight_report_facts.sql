-- uses: product_performance, product_scores, category_performance, ads_funnel
WITH placed AS (SELECT net_sales, row_number() OVER (ORDER BY net_sales DESC) AS place FROM product_performance),
campaigns AS (SELECT * FROM ads_funnel WHERE roas IS NOT NULL)
SELECT 'top_six_share' AS fact, NULL AS subject, sum(net_sales) FILTER (place <= 6) / nullif(sum(net_sales), 0) AS value
FROM placed
UNION ALL
SELECT 'top_twenty_share', NULL, sum(net_sales) FILTER (place <= 20) / nullif(sum(net_sales), 0) FROM placed
UNION ALL
SELECT 'high_opportunity_products', NULL, count(*) FROM product_scores WHERE opportunity_score >= 70
UNION ALL
SELECT 'best_category', first(category ORDER BY net_sales DESC, category), max(net_sales) FROM category_performance
UNION ALL
SELECT 'best_campaign', first(campaign_id ORDER BY roas DESC, campaign_id), max(roas) FROM campaigns
UNION ALL
SELECT 'worst_campaign', first(campaign_id ORDER BY roas, campaign_id), min(roas) FROM campaigns
UNION ALL
SELECT 'top_opportunity', first(product_id ORDER BY opportunity_score DESC, product_id), max(opportunity_score)
FROM product_scores
