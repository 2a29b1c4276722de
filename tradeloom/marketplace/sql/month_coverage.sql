WITH placed AS (SELECT *, order_purchase_timestamp::DATE AS bought FROM mk_orders),
days AS (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS d FROM placed)
SELECT
    strftime(d, '%Y-%m') AS month_key,
    day(last_day(min(d)))::INTEGER AS calendar_days,
    count(DISTINCT d) < calendar_days AS is_cut_off,
    count(DISTINCT bought) AS days_with_orders,
    count(order_id) AS placed_orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders
FROM days LEFT JOIN placed ON bought = d
GROUP BY month_key
