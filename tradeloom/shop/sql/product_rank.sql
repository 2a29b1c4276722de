-- uses: product_performance
SELECT
    product_id,
    category,
    product_name,
    net_sales,
    units,
    dense_rank() OVER (peers ORDER BY net_sales DESC) AS sales_rank,
    sum(net_sales) OVER (peers ORDER BY net_sales DESC, product_id) / nullif(sum(net_sales) OVER peers, 0)
        AS cumulative_share
FROM product_performance
WINDOW peers AS (PARTITION BY category)
