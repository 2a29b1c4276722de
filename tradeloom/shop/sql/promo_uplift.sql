-- uses: completed_orders, promotion_days
SELECT
    (isodow(d) > 5)::INTEGER AS is_weekend,
    (promotion_day IS NOT NULL)::INTEGER AS is_promotion,
    count(DISTINCT d) AS day_count,
    sum(net_sales) AS net_sales,
    sum(net_sales) / day_count AS avg_daily_net_sales
FROM (SELECT DATE '2025-01-01' + n::INTEGER AS d FROM range(365) t (n))
LEFT JOIN promotion_days ON promotion_day = d
LEFT JOIN completed_orders ON order_date = d
GROUP BY is_weekend, is_promotion
