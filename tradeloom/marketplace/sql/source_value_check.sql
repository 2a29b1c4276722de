-- uses: next_snapshot_cells
WITH checked (source_name, column_name, kind) AS (
    VALUES
        ('order_items', 'price', 'amount'), ('order_items', 'freight_value', 'amount'),
        ('payments', 'payment_value', 'amount'), ('reviews', 'review_score', 'score'),
        ('orders', 'order_purchase_timestamp', 'time'), ('orders', 'order_approved_at', 'time'),
        ('orders', 'order_delivered_carrier_date', 'time'), ('orders', 'order_delivered_customer_date', 'time'),
        ('orders', 'order_estimated_delivery_date', 'time'), ('order_items', 'shipping_limit_date', 'time'),
        ('reviews', 'review_creation_date', 'time'), ('reviews', 'review_answer_timestamp', 'time')
),
parsed AS (
    SELECT
        *,
        CASE WHEN kind <> 'time' AND regexp_full_match(value, '[-+]?\d+(\.\d+)?')
            THEN CAST(value AS DOUBLE) END AS number,
        CASE WHEN kind = 'time' AND (
            NOT is_delivery OR regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        ) THEN try_cast(value AS TIMESTAMP) END AS moment
    FROM checked LEFT JOIN next_snapshot_cells USING (source_name, column_name)
)
SELECT
    source_name,
    column_name,
    count(row_id) AS row_count,
    count(row_id) FILTER (if(kind = 'time', value IS NOT NULL AND moment IS NULL, number IS NULL)) AS unreadable_rows,
    count(*) FILTER (if(kind = 'score', number NOT BETWEEN 1 AND 5, number < 0)) AS out_of_range_rows,
    min(moment) AS min_time,
    max(moment) AS max_time,
    CASE
        WHEN unreadable_rows + out_of_range_rows > 0 THEN 'failed'
        WHEN column_name = 'order_purchase_timestamp' AND min_time IS NULL THEN 'failed'
        ELSE 'passed'
    END AS status
FROM parsed
GROUP BY source_name, column_name
