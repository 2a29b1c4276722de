-- uses: product_feed_records
SELECT * EXCLUDE (reason) FROM product_feed_records WHERE reason IS NULL
