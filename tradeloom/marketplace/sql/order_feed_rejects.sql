-- uses: timed_records
SELECT
    file_id AS source_file_id,
    record_number AS source_record_number,
    field['order_id'] AS order_id,
    CASE
        WHEN order_id || field['customer_id'] || field['order_status'] || field['order_purchase_timestamp']
            || field['order_estimated_delivery_date'] IS NULL THEN 'missing_field'
        WHEN list_bool_or(list_transform(header, lambda name:
            regexp_matches(name, '^order_.*_(timestamp|at|date)$') AND field[name] IS NOT NULL AND moment[name] IS NULL
        )) THEN 'unreadable_time'
    END AS reason
FROM timed_records
WHERE feed = 'orders' AND reason IS NOT NULL
