-- The warehouse build's report without its build id.
-- uses: warehouse_quality_gate
WITH totals (table_name, row_count, total) AS (
    SELECT 'dim_customer', count(*), sum(delivered_order_count)::DECIMAL(22, 2) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (category_translation_status = 'translated')
    FROM dim_product
    UNION ALL SELECT 'dim_seller', count(*), count(*) FILTER (geography_match_status = 'matched') FROM dim_seller
    UNION ALL SELECT 'dim_date', count(*), count(*) FILTER (weekday > 5) FROM dim_date
    UNION ALL
    SELECT 'bridge_customer_identity', count(*), count(*) FILTER (geography_match_status = 'matched')
    FROM bridge_customer_identity
    UNION ALL SELECT 'fact_orders', count(*), sum(item_count)::BIGINT FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*), sum(price) FROM mk_order_items
    UNION ALL SELECT 'fact_payments', count(*), sum(payment_value) FROM mk_payments
    UNION ALL SELECT 'fact_reviews', count(*), sum(review_score)::BIGINT FROM mk_reviews
)
SELECT
    table_name,
    row_count,
    coalesce(total, 0) AS control_total,
    (SELECT if(bool_and(status = 'passed'), 'completed', 'failed') FROM warehouse_quality_gate) AS build_status
FROM totals
