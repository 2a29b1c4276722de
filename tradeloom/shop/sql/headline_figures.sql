-- uses: completed_orders
WITH sales AS (
    SELECT
        (SELECT coalesce(sum(gross_amount), 0) FROM shop_orders WHERE status IN ('completed', 'refunded')) AS gmv,
        coalesce(sum(net_sales), 0) AS net_sales,
        count(*) AS orders,
        coalesce(sum(profit), 0) AS gross_profit,
        sum(profit) / nullif(sum(net_sales), 0) AS gross_margin,
        avg(net_sales) AS aov,
        count(DISTINCT user_id) AS users,
        (SELECT avg(again) FROM (SELECT (count(*) > 1)::INTEGER AS again FROM completed_orders GROUP BY user_id))
            AS repeat_rate
    FROM completed_orders
),
advertising AS (
    SELECT
        sum(clicks) / nullif(sum(impressions), 0) AS ctr,
        sum(conversions) / nullif(sum(clicks), 0) AS cvr,
        sum(spend) / nullif(sum(clicks), 0) AS cpc,
        sum(spend) / nullif(sum(conversions), 0) AS cpa,
        sum(attributed_revenue) / nullif(sum(spend), 0) AS roas
    FROM shop_ads
)
SELECT * FROM sales POSITIONAL JOIN advertising
