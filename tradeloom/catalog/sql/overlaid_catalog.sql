-- The product master before it is scored.
-- uses: product_feed_normalize, feed_category_mapping
WITH outside AS (
    SELECT p.* REPLACE (m.category AS category), row_number() OVER (ORDER BY p.file_id, record_number) AS place
    FROM product_feed_normalize p JOIN feed_category_mapping m USING (product_id)
    WHERE batch_accepted
),
slots AS (SELECT *, row_number() OVER (ORDER BY product_id) AS place FROM shop_products),
kept AS (SELECT * FROM slots ANTI JOIN outside USING (place))
SELECT
    product_id AS catalog_product_id, product_id, product_name, category, price, sold_count, rating, review_count,
    shop_name, location, data_source_type
FROM kept
UNION ALL
SELECT
    s.product_id,
    CASE
        WHEN length(o.product_id) > 16 OR o.product_id IN (SELECT product_id FROM kept) THEN 'E'
            || sha1(o.product_id)[:15]
        ELSE o.product_id
    END,
    o.product_name[:255], o.category, o.price, s.sold_count, o.rating, o.review_count,
    'External Market Dataset', 'External Market', 'external_market'
FROM slots s JOIN outside o USING (place)
