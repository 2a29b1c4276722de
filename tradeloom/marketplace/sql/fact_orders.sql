WITH counted AS (
    SELECT
        order_id,
        customer_id,
        customer_unique_id,
        order_status,
        order_purchase_timestamp AS purchase_timestamp,
        order_approved_at AS approved_timestamp,
        order_delivered_carrier_date AS delivered_carrier_timestamp,
        order_delivered_customer_date AS delivered_timestamp,
        order_estimated_delivery_date AS estimated_delivery_timestamp,
        CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS purchase_date_key,
        (SELECT count(*) FROM mk_order_items c WHERE c.order_id = o.order_id) AS item_count,
        (SELECT count(*) FROM mk_payments c WHERE c.order_id = o.order_id) AS payment_record_count,
        (SELECT count(*) FROM mk_reviews c WHERE c.order_id = o.order_id) AS review_record_count
    FROM mk_orders o JOIN mk_customers USING (customer_id)
)
SELECT
    *,
    CAST(item_count > 0 AS INTEGER) AS has_items,
    CAST(payment_record_count > 0 AS INTEGER) AS has_payment,
    CAST(review_record_count > 0 AS INTEGER) AS has_review,
    'BRL' AS currency_code
FROM counted
