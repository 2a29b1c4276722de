-- uses: mart_monthly_performance, mart_category_performance, mart_customer_rfm
WITH selections (selection) AS (VALUES ('all'), ('sliced')),
months AS (
    SELECT
        selection,
        CAST(sum(merchandise_gmv_brl) AS DOUBLE) AS monthly_gmv,
        avg(average_review_score) AS monthly_review_score,
        sum(canceled_orders) / sum(total_placed_orders) AS monthly_cancel_rate
    FROM selections LEFT JOIN mart_monthly_performance ON selection = 'all' OR month_key LIKE '2023-%'
    GROUP BY selection
),
categories AS (
    SELECT
        selection,
        CAST(sum(orders) AS DOUBLE) AS category_orders,
        avg(average_item_price_brl) AS category_item_price,
        avg(low_rating_rate) AS category_low_rating_rate,
        sum(freight_value_brl) / nullif(sum(merchandise_gmv_brl), 0) AS category_freight_ratio
    FROM selections LEFT JOIN mart_category_performance ON selection = 'all'
        OR category_translation_status = 'translated'
    GROUP BY selection
),
buyers AS (
    SELECT
        selection,
        CAST(count(customer_unique_id) AS DOUBLE) AS rfm_customers,
        avg(is_repeat_customer) AS rfm_repeat_rate,
        avg(monetary_value_brl) AS rfm_average_monetary
    FROM selections
    LEFT JOIN mart_customer_rfm ON selection = 'all' OR rfm_segment IN ('Champions', 'Loyal Customers', 'At Risk')
    GROUP BY selection
)
SELECT selection, measure, value
FROM (SELECT * FROM months JOIN categories USING (selection) JOIN buyers USING (selection))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (selection))))
