SELECT
    order_id,
    customer_unique_id,
    order_status,
    order_purchase_timestamp AS purchase_timestamp,
    (SELECT count(*) FROM mk_order_items c WHERE c.order_id = o.order_id) AS units_sold,
    (SELECT coalesce(sum(price), 0) FROM mk_order_items c WHERE c.order_id = o.order_id) AS merchandise_gmv_brl,
    (SELECT coalesce(sum(freight_value), 0) FROM mk_order_items c WHERE c.order_id = o.order_id) AS freight_value_brl,
    (SELECT coalesce(sum(payment_value), 0) FROM mk_payments c WHERE c.order_id = o.order_id) AS paid_value_brl,
    (SELECT count(*) FROM mk_reviews c WHERE c.order_id = o.order_id) AS review_count,
    (SELECT coalesce(sum(review_score), 0)::BIGINT FROM mk_reviews c WHERE c.order_id = o.order_id) AS review_score_sum
FROM mk_orders o JOIN mk_customers USING (customer_id)
