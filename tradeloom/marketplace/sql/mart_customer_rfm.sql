-- uses: delivered_orders
WITH buyers AS (
    SELECT
        customer_unique_id,
        max(max(purchase_date)) OVER () + 1 AS as_of_date,
        max(purchase_date) AS last_purchase_date,
        CAST(as_of_date - last_purchase_date AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(price), 0) AS monetary_value_brl,
        CAST(frequency > 1 AS INTEGER) AS is_repeat_customer
    FROM delivered_orders LEFT JOIN mk_order_items USING (order_id)
    GROUP BY customer_unique_id
),
scored AS (
    SELECT
        * EXCLUDE (others),
        least(5, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // others)::INTEGER AS r_score,
        least(5, frequency)::INTEGER AS f_score,
        least(5, 1 + 5 * (rank() OVER (ORDER BY monetary_value_brl) - 1) // others)::INTEGER AS m_score
    FROM (SELECT *, greatest(count(*) OVER () - 1, 1) AS others FROM buyers)
)
SELECT
    *,
    100 * r_score + 10 * f_score + m_score AS rfm_score,
    CASE
        WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
        WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
        WHEN r_score >= 4 AND f_score IN (2, 3) THEN 'Potential Loyalists'
        WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
        WHEN m_score >= 4 AND f_score >= 2 THEN 'Big Spenders'
        WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
        WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
        ELSE 'Needs Attention'
    END AS rfm_segment
FROM scored
