-- uses: completed_orders
WITH sold AS (
    SELECT coalesce(category, '(blank)') AS category, month_key, user_id
    FROM completed_orders LEFT JOIN shop_products USING (product_id)
    WHERE year(order_date) = 2025
),
months AS (SELECT category, month_key, count(DISTINCT user_id) AS purchasing_users FROM sold GROUP BY ALL),
years AS (
    SELECT
        category,
        count(*) AS purchasing_users_fy,
        count(*) FILTER (n > 1) AS repeat_users_fy,
        avg((n > 1)::INTEGER) AS repeat_rate_fy
    FROM (SELECT category, user_id, count(*) AS n FROM sold GROUP BY ALL)
    GROUP BY category
)
SELECT * FROM months JOIN years USING (category)
