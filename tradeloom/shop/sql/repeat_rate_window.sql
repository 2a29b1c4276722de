-- uses: completed_orders
SELECT count(*) AS purchasing_users, count(*) FILTER (n > 1) AS repeat_users, avg((n > 1)::INTEGER) AS repeat_rate
FROM (SELECT count(*) AS n FROM completed_orders WHERE year(order_date) = 2025 GROUP BY user_id)
