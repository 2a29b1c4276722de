-- uses: completed_orders, promotion_days
SELECT
    count(promotion_day) AS promo_days,
    count(*) - promo_days AS regular_days,
    avg(sales) FILTER (promotion_day IS NOT NULL) AS promo_mean,
    avg(sales) FILTER (promotion_day IS NULL) AS regular_mean,
    promo_mean / nullif(regular_mean, 0) - 1 AS uplift
FROM (SELECT order_date, sum(net_sales) AS sales FROM completed_orders WHERE year(order_date) = 2025
    GROUP BY order_date)
LEFT JOIN promotion_days ON promotion_day = order_date
