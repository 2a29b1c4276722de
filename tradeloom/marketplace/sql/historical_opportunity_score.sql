-- uses: delivered_orders
WITH catalog AS (SELECT product_id, coalesce(product_category_name, '__missing__') AS category_id FROM mk_products),
items AS (
    SELECT
        *,
        (SELECT max(order_purchase_timestamp)::DATE FROM mk_orders WHERE order_status = 'delivered') - purchase_date
            AS age
    FROM mk_order_items JOIN delivered_orders USING (order_id) JOIN catalog USING (product_id)
),
sales AS (
    SELECT
        product_id,
        category_id,
        sum(price) AS gmv,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_unique_id) AS buyers,
        count(DISTINCT seller_id) AS sellers,
        sum(freight_value) / nullif(sum(price), 0) AS freight_ratio,
        count(*) FILTER (age < 180) AS recent,
        count(*) FILTER (age BETWEEN 180 AND 359) AS earlier
    FROM items
    GROUP BY ALL
),
opinions AS (
    SELECT
        product_id,
        count(review_score) AS reviews,
        coalesce(sum(review_score), 0) AS points,
        count(DISTINCT order_id) FILTER (review_score IS NOT NULL) AS reviewed
    FROM (SELECT DISTINCT product_id, order_id FROM items) LEFT JOIN mk_reviews USING (order_id)
    GROUP BY product_id
),
evidence AS (
    SELECT
        *,
        dense_rank() OVER (category ORDER BY gmv DESC) AS category_rank,
        count(DISTINCT gmv) OVER category AS ranks,
        coalesce((recent - earlier) / nullif(recent + earlier, 0), 0) AS growth,
        coalesce(sum(recent - earlier) OVER category / nullif(sum(recent + earlier) OVER category, 0), 0)
            AS category_growth,
        coalesce(ln(1 + greatest(gmv, 0)) / nullif(ln(1 + greatest(max(gmv) OVER (), 0)), 0), 0) AS sales_signal,
        ln(1 + buyers) / ln(1 + max(buyers) OVER ()) AS reach_signal,
        (points + 5 * coalesce(sum(points) OVER () / nullif(sum(reviews) OVER (), 0), 3)) / (reviews + 5)
            AS steadied_score
    FROM sales JOIN opinions USING (product_id)
    WINDOW category AS (PARTITION BY category_id)
)
SELECT
    product_id,
    category_id,
    e.orders IS NOT NULL AS sales_observed,
    coalesce(gmv, 0) AS merchandise_gmv_brl,
    coalesce(e.orders, 0) AS orders,
    coalesce(e.buyers, 0) AS buyers,
    coalesce(e.sellers, 0) AS sellers,
    coalesce(e.reviews, 0) AS reviews,
    points / nullif(e.reviews, 0) AS average_review_score,
    reviewed / e.orders AS review_coverage,
    freight_ratio,
    category_rank,
    growth,
    category_growth,
    20 * sales_signal
        + 15 * reach_signal
        + 20 * greatest(0, least(1, (steadied_score - 1) / 4))
        + 10 / e.sellers
        + 10 * greatest(0, least(1, 1 - coalesce(freight_ratio, 1)))
        + 10 * (1 - (category_rank - 1) / ranks)
        + 15 * greatest(0, least(1, 0.5 + (growth - category_growth) / 2)) AS opportunity_score
FROM catalog LEFT JOIN evidence e USING (product_id, category_id)
