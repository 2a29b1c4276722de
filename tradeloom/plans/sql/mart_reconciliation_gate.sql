-- uses: mart_business_overview, mart_monthly_performance, mart_category_performance
-- uses: mart_customer_rfm, mart_customer_segments
WITH overview AS (
    SELECT * EXCLUDE (as_of_date, repeat_purchase_rate, aov_brl, cancel_rate, currency_code) FROM mart_business_overview
),
totals (mart, figures) AS (
    SELECT 'overview', to_json(overview) FROM overview
    UNION ALL
    SELECT 'monthly', to_json(t)
    FROM (SELECT sum(COLUMNS('^(.*orders|.*_(?:gmv|value)_brl|units_sold)$')) AS '\1' FROM mart_monthly_performance) t
    UNION ALL
    SELECT 'category', to_json(t)
    FROM (SELECT sum(COLUMNS('^(.*_(?:gmv|value)_brl|units_sold)$')) AS '\1' FROM mart_category_performance) t
    UNION ALL
    SELECT 'rfm', json_object(
        'purchasing_customers', count(*), 'repeat_customers', sum(is_repeat_customer),
        'merchandise_gmv_brl', sum(monetary_value_brl), 'orders', sum(frequency)
    )
    FROM mart_customer_rfm
    UNION ALL
    SELECT 'segments', json_object(
        'purchasing_customers', sum(customers), 'repeat_customers', sum(repeat_customers),
        'merchandise_gmv_brl', sum(total_monetary_value_brl)
    )
    FROM mart_customer_segments
),
pairs AS (
    SELECT
        mart,
        measure,
        coalesce(json_extract_string(figures, measure)::DOUBLE, 0) AS mart_value,
        coalesce(json_extract_string((SELECT to_json(overview) FROM overview), measure)::DOUBLE, 0) AS fact_value
    FROM (SELECT *, unnest(json_keys(figures)) AS measure FROM totals)
)
SELECT *, if(abs(mart_value - fact_value) <= greatest(1e-6, 1e-9 * abs(fact_value)), 'passed', 'failed') AS status
FROM pairs
