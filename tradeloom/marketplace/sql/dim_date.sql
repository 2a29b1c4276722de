WITH moments AS (
    SELECT unnest([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ]) AS moment
    FROM mk_orders
    UNION ALL SELECT shipping_limit_date FROM mk_order_items
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM mk_reviews
),
days AS (
    SELECT CAST(unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY)) AS DATE) AS d FROM moments
)
SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    d AS calendar_date,
    CAST(year(d) AS INTEGER) AS year,
    'Q' || quarter(d) AS quarter,
    strftime(d, '%Y-%m') AS month,
    CAST(month(d) AS INTEGER) AS month_number,
    CAST(strftime(d, '%W') AS INTEGER) AS week,
    CAST(isodow(d) AS INTEGER) AS weekday,
    CAST(isodow(d) > 5 AS INTEGER) AS is_weekend
FROM days
