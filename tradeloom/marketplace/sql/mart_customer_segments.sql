-- uses: mart_customer_rfm
SELECT
    rfm_segment,
    count(*) AS customers,
    count(*) FILTER (frequency > 1) AS repeat_customers,
    repeat_customers / customers AS repeat_purchase_rate,
    avg(recency_days) AS average_recency_days,
    avg(frequency) AS average_frequency,
    sum(monetary_value_brl) AS total_monetary_value_brl,
    avg(monetary_value_brl) AS average_monetary_value_brl,
    count(*) / sum(count(*)) OVER () AS customer_share
FROM mart_customer_rfm
GROUP BY rfm_segment
