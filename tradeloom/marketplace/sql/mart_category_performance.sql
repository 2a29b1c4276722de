-- uses: delivered_orders, dim_product
WITH items AS (
    SELECT *, coalesce(category_pt, '__missing__') AS category_id
    FROM mk_order_items JOIN dim_product USING (product_id) SEMI JOIN delivered_orders USING (order_id)
),
sales AS (
    SELECT
        category_id,
        max(category_pt) AS category_pt,
        max(category_en) AS category_en,
        max(coalesce(category_en, category_pt, 'Uncategorized')) AS category_display_name,
        max(category_translation_status) AS category_translation_status,
        count(DISTINCT order_id) AS orders,
        count(*) AS units_sold,
        sum(price) AS merchandise_gmv_brl,
        avg(price) AS average_item_price_brl,
        sum(freight_value) AS freight_value_brl,
        if(sum(price) = 0, 0, sum(freight_value) / sum(price)) AS freight_ratio
    FROM items
    GROUP BY ALL
),
opinions AS (
    SELECT category_id, avg(review_score) AS average_review_score, avg((review_score <= 2)::INTEGER) AS low_rating_rate
    FROM (SELECT DISTINCT category_id, order_id FROM items) JOIN mk_reviews USING (order_id)
    GROUP BY category_id
)
SELECT * FROM sales LEFT JOIN opinions USING (category_id)
