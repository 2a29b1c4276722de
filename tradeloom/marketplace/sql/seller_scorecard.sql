-- uses: delivered_orders, dim_seller
WITH items AS (SELECT * FROM mk_order_items SEMI JOIN delivered_orders USING (order_id)),
sales AS (
    SELECT seller_id, count(*) AS units, sum(price) AS gmv, sum(freight_value) / nullif(sum(price), 0) AS freight_ratio
    FROM items
    GROUP BY seller_id
),
own_orders AS (
    SELECT * FROM (SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM items GROUP BY ALL)
    JOIN delivered_orders USING (order_id)
),
service AS (
    SELECT
        seller_id,
        count(*) AS order_count,
        count(*) FILTER (order_delivered_carrier_date > deadline)
            / nullif(count(order_delivered_carrier_date), 0) AS late_shipping_rate,
        count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
            / nullif(count(order_delivered_customer_date), 0) AS late_delivery_rate,
        avg(order_delivered_customer_date::DATE - purchase_date) AS average_delivery_days,
        avg((order_id IN (SELECT order_id FROM mk_reviews))::INTEGER) AS review_coverage
    FROM own_orders
    GROUP BY seller_id
),
opinions AS (
    SELECT seller_id, avg(review_score) AS average_review_score, avg((review_score <= 2)::INTEGER) AS low_rating_rate
    FROM own_orders JOIN mk_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT
    seller_id,
    seller_state,
    coalesce(order_count, 0) AS orders,
    coalesce(units, 0) AS units_sold,
    coalesce(gmv, 0) AS merchandise_gmv_brl,
    freight_ratio,
    late_shipping_rate,
    late_delivery_rate,
    average_delivery_days,
    review_coverage,
    average_review_score,
    low_rating_rate
FROM dim_seller FULL JOIN (SELECT * FROM sales JOIN service USING (seller_id) LEFT JOIN opinions USING (seller_id))
    USING (seller_id)
