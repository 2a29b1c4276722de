-- uses: judged_child_records, order_feed_rejects, mart_monthly_performance
WITH items AS (
    SELECT order_id, order_item_id, price, freight_value, NULL AS version FROM mk_order_items
    UNION ALL
    SELECT field['order_id'], try_cast(field['order_item_id'] AS INTEGER), try_cast(field['price'] AS DECIMAL(12, 2)),
        try_cast(field['freight_value'] AS DECIMAL(12, 2)), version
    FROM judged_child_records WHERE good AND feed = 'order_items'
),
payments AS (
    SELECT order_id, payment_sequential, payment_value, NULL AS version FROM mk_payments
    UNION ALL
    SELECT field['order_id'], try_cast(field['payment_sequential'] AS INTEGER),
        try_cast(field['payment_value'] AS DECIMAL(12, 2)), version
    FROM judged_child_records WHERE good AND feed = 'payments'
),
reviews AS (
    SELECT order_id, review_id, review_score, NULL AS version FROM mk_reviews
    UNION ALL
    SELECT field['order_id'], field['review_id'], try_cast(field['review_score'] AS INTEGER), version
    FROM judged_child_records WHERE good AND feed = 'reviews'
),
restated AS (
    WITH mk_orders AS (SELECT * FROM orders_upsert),
    mk_order_items AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM items ORDER BY version DESC NULLS LAST),
    mk_payments AS (SELECT DISTINCT ON (order_id, payment_sequential) * FROM payments ORDER BY version DESC NULLS LAST),
    mk_reviews AS (SELECT DISTINCT ON (order_id, review_id) * FROM reviews ORDER BY version DESC NULLS LAST)
    SELECT * FROM ({mart_monthly_performance})
)
SELECT
    restated.*,
    restated.merchandise_gmv_brl - coalesce(earlier.merchandise_gmv_brl, 0) AS gmv_change_brl,
    (SELECT count(*) FROM order_feed_rejects) + (SELECT count(*) FROM judged_child_records WHERE NOT good)
        AS quarantined_records
FROM restated LEFT JOIN mart_monthly_performance earlier USING (month_key)
