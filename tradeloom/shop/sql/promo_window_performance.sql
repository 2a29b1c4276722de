-- uses: promotion_days
WITH windows AS (SELECT promotion_day::VARCHAR AS promotion FROM promotion_days UNION ALL SELECT 'none'),
placed AS (
    SELECT *, coalesce(promotion_day::VARCHAR, 'none') AS promotion, status = 'completed' AS sold
    FROM shop_orders LEFT JOIN promotion_days ON abs(order_date - promotion_day) <= 1
),
spent AS (
    SELECT coalesce(promotion_day::VARCHAR, 'none') AS promotion, sum(spend) AS spend
    FROM shop_ads LEFT JOIN promotion_days ON abs(ad_date - promotion_day) <= 1
    GROUP BY ALL
)
SELECT
    promotion,
    count(order_id) AS placed_orders,
    sum(if(sold, net_sales, 0)) AS net_sales,
    sum(if(sold, discount_amount, 0)) AS discount_amount,
    sum(if(sold, net_sales - cost, 0)) AS gross_profit,
    avg(net_sales) FILTER (sold) AS aov,
    avg((status = 'cancelled')::INTEGER) AS cancel_rate,
    avg((status = 'refunded')::INTEGER) AS refund_rate,
    coalesce(max(spend), 0) AS ad_spend
FROM windows LEFT JOIN placed USING (promotion) LEFT JOIN spent USING (promotion)
GROUP BY promotion
