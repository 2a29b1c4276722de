-- uses: landed_records
SELECT
    field['seller_id'] AS seller_id,
    field['seller_zip_code_prefix'] AS seller_zip_code_prefix,
    field['seller_city'] AS seller_city,
    field['seller_state'] AS seller_state,
    file_id,
    record_number
FROM landed_records
WHERE feed = 'sellers'
