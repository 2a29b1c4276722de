-- uses: product_scores
SELECT
    product_name,
    dense_rank() OVER (ORDER BY sum(opportunity_score * 100) / count(*) DESC) AS opportunity_rank,
    avg(opportunity_score) AS average_opportunity_score,
    avg(hot_score) AS average_hot_score
FROM shop_products JOIN product_scores USING (product_id)
GROUP BY product_name
QUALIFY opportunity_rank <= 10
