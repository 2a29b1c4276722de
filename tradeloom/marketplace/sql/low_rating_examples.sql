-- What the model of low review scores learns from.
SELECT
    (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::DOUBLE AS is_late,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE) / 7 AS delivery_weeks,
    item_count::DOUBLE AS item_count,
    freight / total AS freight_share,
    (review_score <= 2)::DOUBLE AS label
FROM mk_reviews
JOIN mk_orders USING (order_id)
JOIN (
    SELECT order_id, count(*) AS item_count, sum(freight_value) AS freight, sum(price + freight_value) AS total
    FROM mk_order_items
    GROUP BY order_id
) USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND total > 0
