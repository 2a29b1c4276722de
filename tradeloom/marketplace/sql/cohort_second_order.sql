-- uses: delivered_orders
WITH persons AS (
    SELECT list(purchase_date ORDER BY order_purchase_timestamp) AS days FROM delivered_orders
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    count(*) AS customers,
    count(gap) AS repeat_customers,
    count(*) FILTER (gap <= 30) AS within_30_days,
    count(*) FILTER (gap <= 60) AS within_60_days,
    repeat_customers / customers AS conversion_rate,
    avg(gap) AS average_gap_days
FROM (SELECT strftime(days[1], '%Y-%m') AS cohort_month, days[2] - days[1] AS gap FROM persons)
GROUP BY cohort_month
