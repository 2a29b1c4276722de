-- uses: promotion_days
WITH years AS (SELECT year(register_date) AS y FROM shop_users UNION SELECT year(order_date) FROM shop_orders),
days AS (
    SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT
    d AS calendar_date,
    year(d)::INTEGER AS year,
    'Q' || quarter(d) AS quarter,
    strftime(d, '%Y-%m') AS month,
    strftime(d, '%Y%m')::INTEGER AS month_sort,
    weekofyear(d)::INTEGER AS week,
    dayname(d) AS weekday,
    (isodow(d) > 5)::INTEGER AS is_weekend,
    (d IN (SELECT promotion_day FROM promotion_days))::INTEGER AS is_promotion,
    (EXISTS (SELECT * FROM promotion_days WHERE abs(d - promotion_day) <= 1))::INTEGER AS near_promotion
FROM days
