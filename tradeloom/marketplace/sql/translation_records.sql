-- uses: landed_records
SELECT
    field['product_category_name'] AS product_category_name,
    field['product_category_name_english'] AS product_category_name_english,
    file_id,
    record_number
FROM landed_records
WHERE feed = 'category_translation'
