-- uses: product_feed_records
SELECT file_id, record_number, reason, product_id FROM product_feed_records WHERE reason IS NOT NULL
