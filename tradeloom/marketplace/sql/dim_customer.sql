WITH history AS (SELECT * FROM mk_customers LEFT JOIN mk_orders USING (customer_id)),
preferred AS (
    SELECT
        customer_unique_id,
        customer_zip_code_prefix AS preferred_customer_zip_code_prefix,
        customer_city AS preferred_customer_city,
        customer_state AS preferred_customer_state
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC NULLS LAST, customer_id
    ) = 1
),
totals AS (
    SELECT
        customer_unique_id,
        count(DISTINCT customer_id) AS customer_record_count,
        CAST(min(order_purchase_timestamp) AS DATE) AS first_order_date,
        CAST(max(order_purchase_timestamp) AS DATE) AS last_order_date,
        count(order_id) AS total_order_count,
        count(*) FILTER (order_status = 'delivered') AS delivered_order_count
    FROM history
    GROUP BY customer_unique_id
)
SELECT * FROM preferred JOIN totals USING (customer_unique_id)
