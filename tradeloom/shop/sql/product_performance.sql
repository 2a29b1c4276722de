-- uses: completed_orders, product_scores
SELECT
    product_id,
    product_name,
    category,
    price,
    hot_score,
    opportunity_score,
    sum(net_sales) AS net_sales,
    sum(quantity)::BIGINT AS units,
    sum(cost) AS cost,
    sum(profit) AS gross_profit,
    sum(profit) / nullif(sum(net_sales), 0) AS gross_margin
FROM completed_orders JOIN shop_products USING (product_id) JOIN product_scores USING (product_id, category)
GROUP BY ALL
