-- uses: dim_customer, dim_product, dim_seller, dim_date, bridge_customer_identity, fact_orders, fact_reviews
WITH linked_items AS (
    SELECT *
    FROM mk_order_items
    SEMI JOIN fact_orders USING (order_id)
    SEMI JOIN dim_product USING (product_id)
    SEMI JOIN dim_seller USING (seller_id)
),
checks (check_name, expected, actual) AS (
    SELECT 'rows:dim_customer', count(DISTINCT customer_unique_id), (SELECT count(*) FROM dim_customer)
    FROM mk_customers
    UNION ALL SELECT 'rows:dim_product', count(*), (SELECT count(*) FROM dim_product) FROM mk_products
    UNION ALL SELECT 'rows:dim_seller', count(*), (SELECT count(*) FROM dim_seller) FROM seller_records
    UNION ALL SELECT 'rows:dim_date', max(calendar_date) - min(calendar_date) + 1, count(*) FROM dim_date
    UNION ALL SELECT 'rows:bridge_customer_identity', count(*), (SELECT count(*) FROM bridge_customer_identity)
    FROM mk_customers
    UNION ALL SELECT 'rows:fact_orders', count(*), (SELECT count(*) FROM fact_orders) FROM mk_orders
    UNION ALL SELECT 'rows:fact_order_items', count(*), count(*) FROM mk_order_items
    UNION ALL SELECT 'rows:fact_payments', count(*), count(*) FROM mk_payments
    UNION ALL SELECT 'rows:fact_reviews', count(*), count(*) FROM mk_reviews
    UNION ALL SELECT 'order_status', count(*), count(*) FILTER (order_status NOT IN ('completed', 'refunded'))
    FROM fact_orders
    UNION ALL SELECT 'item_links', count(*), (SELECT count(*) FROM linked_items) FROM mk_order_items
    UNION ALL SELECT 'payment_links', count(*), count(customer_id)
    FROM mk_payments LEFT JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'review_links', count(*), count(customer_id) FROM mk_reviews LEFT JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'item_amounts', count(*), count(*) FILTER (least(price, freight_value) >= 0) FROM mk_order_items
    UNION ALL SELECT 'payment_amounts', count(*), count(*) FILTER (payment_value >= 0) FROM mk_payments
    UNION ALL SELECT 'review_scores', count(*), count(*) FILTER (review_score BETWEEN 1 AND 5) FROM mk_reviews
    UNION ALL SELECT 'review_keys', count(*), count(DISTINCT review_id) FROM fact_reviews
    UNION ALL SELECT 'gmv_join_safety', sum(price), (SELECT sum(price) FROM linked_items) FROM mk_order_items
    UNION ALL
    SELECT
        'child_counts',
        (SELECT count(*) FROM mk_order_items) + (SELECT count(*) FROM mk_payments) + (SELECT count(*) FROM mk_reviews),
        sum(item_count + payment_record_count + review_record_count)
    FROM fact_orders
)
SELECT *, if(expected = actual, 'passed', 'failed') AS status
FROM (SELECT check_name, coalesce(expected, 0) AS expected, coalesce(actual, 0) AS actual FROM checks)
