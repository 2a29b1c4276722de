-- uses: landed_rows
WITH required (feed, names) AS (
    VALUES
        ('orders', [
            'order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'
        ]),
        ('order_items', [
            'order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'
        ]),
        ('payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value']),
        ('reviews', [
            'review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message',
            'review_creation_date', 'review_answer_timestamp'
        ]),
        ('sellers', ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
        ('category_translation', ['product_category_name', 'product_category_name_english'])
),
contents AS (
    SELECT file_id, max(record_number) AS records, arg_min(fields, record_number) AS header FROM landed_rows
    GROUP BY ALL
),
files AS (
    SELECT
        file_id,
        feed,
        octet_length(content) AS size_bytes,
        sha256(content) AS file_sha256,
        coalesce(records, 0) AS record_count,
        list_sort(list_filter(names, lambda name: NOT list_contains(coalesce(header, []), name))) AS missing
    FROM landing_files JOIN required USING (feed) LEFT JOIN contents USING (file_id)
)
SELECT
    * EXCLUDE (missing),
    CASE WHEN size_bytes > 0 AND len(missing) > 0 THEN array_to_string(missing, ',') END AS missing_columns,
    CASE
        WHEN size_bytes = 0 THEN 'empty'
        WHEN record_count = 0 THEN 'no_rows'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'passed'
    END AS status
FROM files
