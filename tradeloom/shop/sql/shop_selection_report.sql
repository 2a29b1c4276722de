-- uses: sliced_orders
WITH labelled AS (
    SELECT
        *,
        unnest(['total', 'month', 'category', 'segment']) AS chart,
        unnest(['(all)', strftime(order_date, '%Y-%m'), category, segment]) AS label
    FROM sliced_orders
),
cells AS (
    SELECT DISTINCT
        chart,
        label,
        greatest(DATE '2025-03-15', if(chart = 'month', date_trunc('month', order_date)::DATE, NULL)) AS first_day,
        least(DATE '2025-09-20', if(chart = 'month', last_day(order_date), NULL)) AS final_day,
        first_day - INTERVAL 1 MONTH AS prior_first,
        final_day + 1 - INTERVAL 1 MONTH - INTERVAL 1 DAY AS prior_final
    FROM labelled
    WHERE order_date BETWEEN DATE '2025-03-15' AND DATE '2025-09-20'
),
seen AS (
    SELECT c.*, o.* EXCLUDE (chart, label), order_date BETWEEN first_day AND final_day AS selected
    FROM cells c JOIN labelled o ON o.chart = c.chart AND (c.chart = 'month' OR o.label = c.label)
),
figures AS (
    SELECT
        chart,
        label,
        sum(if(selected AND status IN ('completed', 'refunded'), gross_amount, 0)) AS gmv,
        sum(if(selected AND sold, net_sales, 0)) AS sales,
        sum(if(selected AND sold, net_sales - cost, 0)) AS gross_profit,
        count(*) FILTER (selected AND sold) AS completed_orders,
        count(DISTINCT user_id) FILTER (selected AND sold) AS purchasing_users,
        sum(net_sales) FILTER (sold AND order_date BETWEEN prior_first AND prior_final) AS net_sales_pm,
        sum(if(selected AND sold AND segment = 'Champions', net_sales, 0)) AS own_champions
    FROM seen
    GROUP BY ALL
),
repeats AS (
    SELECT chart, label, avg((orders > 1)::INTEGER) AS repeat_rate_fy
    FROM (
        SELECT chart, label, user_id, count(*) AS orders FROM seen WHERE sold AND year(order_date) = 2025 GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    chart,
    label,
    (row_number() OVER (PARTITION BY chart ORDER BY if(chart = 'month', 0, -sales), label))::INTEGER AS position,
    gmv,
    sales AS net_sales,
    gross_profit,
    gross_profit / nullif(sales, 0) AS gross_margin,
    completed_orders,
    sales / nullif(completed_orders, 0) AS aov,
    purchasing_users,
    net_sales_pm,
    (sales - net_sales_pm) / nullif(net_sales_pm, 0) AS net_sales_mom,
    repeat_rate_fy,
    if(chart = 'segment', sum(own_champions) OVER (PARTITION BY chart), own_champions) AS champion_sales,
    (SELECT sum(attributed_revenue) / nullif(sum(spend), 0) FROM shop_ads WHERE ad_date BETWEEN first_day AND final_day)
        AS roas
FROM cells JOIN figures USING (chart, label) LEFT JOIN repeats USING (chart, label)
