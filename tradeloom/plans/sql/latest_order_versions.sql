-- The winning record of each order in the order feed.
-- uses: timed_records
SELECT
    field['order_id'] AS order_id,
    field['customer_id'] AS customer_id,
    field['order_status'] AS order_status,
    moment['order_purchase_timestamp'] AS order_purchase_timestamp,
    moment['order_approved_at'] AS order_approved_at,
    moment['order_delivered_carrier_date'] AS order_delivered_carrier_date,
    moment['order_delivered_customer_date'] AS order_delivered_customer_date,
    moment['order_estimated_delivery_date'] AS order_estimated_delivery_date,
    file_id AS source_file_id,
    count(*) OVER (PARTITION BY order_id) AS versions
FROM timed_records
WHERE feed = 'orders'
    AND order_id || customer_id || order_status IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
    AND (order_approved_at IS NULL) = (field['order_approved_at'] IS NULL)
    AND (order_delivered_carrier_date IS NULL) = (field['order_delivered_carrier_date'] IS NULL)
    AND (order_delivered_customer_date IS NULL) = (field['order_delivered_customer_date'] IS NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, file_id DESC, record_number DESC) = 1
