-- uses: mart_category_performance, mart_monthly_performance, mart_business_overview, mart_customer_segments
WITH candidates (finding, subject, value) AS (
    SELECT 'top_category', category_id, CAST(merchandise_gmv_brl AS DOUBLE) FROM mart_category_performance
    UNION ALL
    SELECT 'worst_rated_category', category_id, low_rating_rate FROM mart_category_performance
    WHERE orders >= 1000 AND low_rating_rate IS NOT NULL
    UNION ALL
    SELECT 'highest_freight_category', category_id, freight_ratio FROM mart_category_performance WHERE orders >= 500
    UNION ALL
    SELECT 'best_month', month_key, merchandise_gmv_brl FROM mart_monthly_performance
    UNION ALL
    SELECT unnest(['top_category', 'worst_rated_category', 'highest_freight_category', 'best_month']), NULL, NULL
    UNION ALL
    SELECT 'repeat_rate', NULL, repeat_purchase_rate FROM mart_business_overview
    UNION ALL
    SELECT 'payment_gap', NULL, paid_value_brl - merchandise_gmv_brl - freight_value_brl FROM mart_business_overview
    UNION ALL
    SELECT 'two_segment_share', NULL, coalesce(sum(customer_share), 0) FROM mart_customer_segments
    WHERE rfm_segment IN ('Hibernating', 'New Customers')
)
SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY finding ORDER BY value DESC NULLS LAST, subject) = 1
