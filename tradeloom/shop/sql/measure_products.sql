-- uses: product_scores, product_performance
SELECT
    s.category,
    price_band,
    count(*) AS product_count,
    count(*) FILTER (s.opportunity_score >= 70) AS high_opportunity_products,
    avg(s.hot_score) AS average_hot_score,
    avg(s.opportunity_score) AS average_opportunity_score,
    coalesce(sum(units), 0)::BIGINT AS units_sold,
    coalesce(sum(net_sales), 0) AS net_sales
FROM product_scores s LEFT JOIN product_performance USING (product_id)
GROUP BY ALL
