-- uses: translation_records
SELECT product_category_name, 'no_translation' AS side, count(*) AS products
FROM mk_products ANTI JOIN translation_records USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
UNION
SELECT product_category_name, 'no_product', 0
FROM translation_records ANTI JOIN mk_products USING (product_category_name)
WHERE product_category_name IS NOT NULL
