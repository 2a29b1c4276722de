-- uses: delivered_orders, item_distances
WITH arrivals AS (
    SELECT
        order_id,
        CASE
            WHEN km IS NULL THEN 'unknown'
            WHEN km < 100 THEN '0-100'
            WHEN km < 500 THEN '100-500'
            WHEN km < 1500 THEN '500-1500'
            ELSE '1500+'
        END AS distance_band,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late,
        order_delivered_customer_date::DATE - purchase_date AS days
    FROM delivered_orders
    LEFT JOIN (SELECT order_id, max(distance_km) AS km FROM item_distances GROUP BY order_id) USING (order_id)
    WHERE order_delivered_customer_date IS NOT NULL
),
speed AS (SELECT distance_band, is_late, count(*) AS orders, avg(days) AS average_delivery_days FROM arrivals
    GROUP BY ALL),
opinions AS (
    SELECT
        distance_band,
        is_late,
        count(review_score) AS reviews,
        avg(review_score) AS average_review_score,
        avg((review_score <= 2)::INTEGER) AS low_rating_rate
    FROM arrivals LEFT JOIN mk_reviews USING (order_id)
    GROUP BY ALL
)
SELECT * FROM speed JOIN opinions USING (distance_band, is_late)
