-- uses: completed_orders
SELECT
    coalesce(category, '(all)') AS selection,
    product_name,
    dense_rank() OVER (PARTITION BY category ORDER BY sum(net_sales) DESC) AS sales_rank,
    sum(net_sales) AS net_sales,
    sum(profit) AS gross_profit
FROM completed_orders JOIN shop_products USING (product_id)
GROUP BY GROUPING SETS ((category, product_name), (product_name))
QUALIFY sales_rank <= 10
