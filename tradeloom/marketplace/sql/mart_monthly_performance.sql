-- uses: order_level
SELECT
    strftime(purchase_timestamp, '%Y-%m') AS month_key,
    count(*) AS total_placed_orders,
    count(*) FILTER (sold) AS orders,
    count(DISTINCT customer_unique_id) FILTER (sold) AS purchasing_customers,
    sum(if(sold, merchandise_gmv_brl, 0)) AS merchandise_gmv_brl,
    sum(if(sold, paid_value_brl, 0)) AS paid_value_brl,
    CAST(sum(if(sold, units_sold, 0)) AS BIGINT) AS units_sold,
    sum(if(sold, freight_value_brl, 0)) AS freight_value_brl,
    coalesce(avg(merchandise_gmv_brl) FILTER (sold), 0) AS aov_brl,
    sum(review_score_sum) FILTER (sold) / nullif(sum(review_count) FILTER (sold), 0) AS average_review_score,
    count(*) FILTER (order_status = 'canceled') AS canceled_orders,
    canceled_orders / total_placed_orders AS cancel_rate,
    'BRL' AS currency_code
FROM (SELECT *, order_status = 'delivered' AS sold FROM order_level)
GROUP BY month_key
