-- The marts build's report without its build id.
-- uses: mart_reconciliation_gate
WITH totals (table_name, row_count, gmv_brl) AS (
    SELECT 'mart_business_overview', count(*), sum(merchandise_gmv_brl) FROM mart_business_overview
    UNION ALL SELECT 'mart_monthly_performance', count(*), coalesce(sum(merchandise_gmv_brl), 0)
    FROM mart_monthly_performance
    UNION ALL SELECT 'mart_customer_rfm', count(*), coalesce(sum(monetary_value_brl), 0) FROM mart_customer_rfm
    UNION ALL SELECT 'mart_customer_segments', count(*), coalesce(sum(total_monetary_value_brl), 0)
    FROM mart_customer_segments
    UNION ALL SELECT 'mart_category_performance', count(*), coalesce(sum(merchandise_gmv_brl), 0)
    FROM mart_category_performance
    UNION ALL SELECT 'analytics_metric_definitions', 16, NULL
)
SELECT * EXCLUDE (passed), if(passed, 'completed', 'failed') AS build_status, if(passed, row_count, 0) AS exported_rows
FROM (SELECT *, (SELECT bool_and(status = 'passed') FROM mart_reconciliation_gate) AS passed FROM totals)
