-- The orders of the report's selected categories and regions, of any date.
-- uses: users_with_rfm
SELECT o.*, product_name, category, coalesce(rfm_segment, '未购买 / 未分群') AS segment, status = 'completed' AS sold
FROM shop_orders o
JOIN shop_products USING (product_id) JOIN shop_users USING (user_id) JOIN users_with_rfm USING (user_id)
WHERE category IN ('Skincare', 'Makeup', 'Hair Care') AND region IN ('Norvale', 'Eastmere')
