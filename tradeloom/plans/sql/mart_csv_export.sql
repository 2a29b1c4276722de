-- uses: mart_customer_rfm
SELECT
    row_number() OVER (ORDER BY customer_unique_id) AS record_number,
    customer_unique_id,
    last_purchase_date::VARCHAR AS last_purchase_date,
    monetary_value_brl::VARCHAR AS monetary_value_brl,
    rfm_score::VARCHAR AS rfm_score,
    rfm_segment
FROM mart_customer_rfm
