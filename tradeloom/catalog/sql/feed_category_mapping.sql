-- uses: product_feed_normalize, category_keywords
WITH mapped AS (
    SELECT product_id, file_id, p.category AS source_category, arg_min(shop_category, precedence) AS category
    FROM product_feed_normalize p LEFT JOIN category_keywords ON regexp_matches(lower(p.category), pattern)
    GROUP BY ALL
)
SELECT *, bool_and(category IS NOT NULL) OVER (PARTITION BY file_id) AS batch_accepted FROM mapped
