-- uses: completed_orders
SELECT
    category,
    sum(net_sales) AS net_sales,
    sum(profit) AS gross_profit,
    sum(profit) / nullif(sum(net_sales), 0) AS gross_margin,
    sum(quantity)::BIGINT AS units
FROM completed_orders JOIN shop_products USING (product_id)
GROUP BY category
