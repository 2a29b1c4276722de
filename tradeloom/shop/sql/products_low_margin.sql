-- uses: product_performance
SELECT product_id, product_name, category, units, gross_margin AS margin
FROM product_performance
QUALIFY units >= avg(units) OVER ()
    AND (net_sales > 0 AND gross_profit < 0.3 * net_sales OR net_sales < 0 AND gross_profit > 0.3 * net_sales)
