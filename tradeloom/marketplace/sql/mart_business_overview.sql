-- uses: delivered_orders
WITH placed AS (SELECT * FROM mk_orders JOIN mk_customers USING (customer_id)),
persons AS (SELECT count(*) AS orders FROM delivered_orders GROUP BY customer_unique_id),
items AS (SELECT * FROM mk_order_items SEMI JOIN delivered_orders USING (order_id)),
totals AS (
    SELECT
        (SELECT max(purchase_date) + 1 FROM delivered_orders) AS as_of_date,
        (SELECT count(*) FROM placed) AS total_placed_orders,
        (SELECT count(*) FROM delivered_orders) AS orders,
        (SELECT count(*) FROM persons) AS purchasing_customers,
        (SELECT count(*) FROM persons p WHERE p.orders > 1) AS repeat_customers,
        (SELECT coalesce(sum(price), 0) FROM items) AS merchandise_gmv_brl,
        (SELECT coalesce(sum(payment_value), 0) FROM mk_payments SEMI JOIN delivered_orders USING (order_id)) AS paid,
        (SELECT count(*) FROM items) AS units_sold,
        (SELECT coalesce(sum(freight_value), 0) FROM items) AS freight_value_brl,
        (SELECT avg(review_score) FROM mk_reviews SEMI JOIN delivered_orders USING (order_id)) AS average_review_score,
        (SELECT count(*) FROM placed WHERE order_status = 'canceled') AS canceled_orders
)
SELECT
    as_of_date,
    total_placed_orders,
    orders,
    purchasing_customers,
    repeat_customers,
    repeat_customers / nullif(purchasing_customers, 0) AS repeat_purchase_rate,
    merchandise_gmv_brl,
    paid AS paid_value_brl,
    units_sold,
    freight_value_brl,
    merchandise_gmv_brl / nullif(orders, 0) AS aov_brl,
    average_review_score,
    canceled_orders,
    canceled_orders / nullif(total_placed_orders, 0) AS cancel_rate,
    'BRL' AS currency_code
FROM totals
