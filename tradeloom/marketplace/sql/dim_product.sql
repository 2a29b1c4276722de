-- uses: translation_records
WITH translations AS (
    SELECT * FROM translation_records
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY file_id, record_number) = 1
)
SELECT
    product_id,
    product_category_name AS category_pt,
    product_category_name_english AS category_en,
    CASE
        WHEN category_pt IS NULL OR replace(category_pt, ' ', '') = '' THEN 'missing'
        WHEN category_en IS NULL THEN 'untranslated'
        ELSE 'translated'
    END AS category_translation_status,
    product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length,
    product_photos_qty,
    product_weight_g,
    product_length_cm,
    product_height_cm,
    product_width_cm
FROM mk_products LEFT JOIN translations USING (product_category_name)
