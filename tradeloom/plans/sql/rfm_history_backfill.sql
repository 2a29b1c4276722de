-- uses: order_level
WITH purchases AS (SELECT *, purchase_timestamp::DATE AS day FROM order_level WHERE order_status = 'delivered'),
cutoffs AS (
    SELECT (unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH)::DATE
        AS as_of
    FROM purchases
),
buyers AS (
    SELECT as_of, customer_unique_id, as_of - max(day) AS recency, count(*) AS orders,
        sum(merchandise_gmv_brl) AS amount,
        greatest(count(*) OVER (PARTITION BY as_of) - 1, 1) AS others
    FROM cutoffs JOIN purchases ON day < as_of
    GROUP BY as_of, customer_unique_id
),
scored AS (
    SELECT
        *,
        least(5, 1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY recency DESC) - 1) // others) AS r,
        least(5, orders) AS f,
        least(5, 1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY amount) - 1) // others) AS m,
        CASE
            WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
            WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
            WHEN r >= 4 AND f = 1 THEN 'New Customers'
            WHEN m >= 4 AND f >= 2 THEN 'Big Spenders'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
            ELSE 'Needs Attention'
        END AS segment
    FROM buyers
)
SELECT
    strftime(now.as_of - 1, '%Y-%m') AS month_key,
    coalesce(earlier.segment, '(new)') AS from_segment,
    now.segment AS to_segment,
    count(*) AS customers,
    sum(now.amount) AS monetary_value_brl,
    avg(now.recency) AS average_recency_days
FROM scored now
LEFT JOIN scored earlier
    ON earlier.customer_unique_id = now.customer_unique_id AND earlier.as_of = now.as_of - INTERVAL 1 MONTH
GROUP BY ALL
