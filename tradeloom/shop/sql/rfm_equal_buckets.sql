-- uses: buyer_segments
SELECT * EXCLUDE (method) FROM buyer_segments WHERE method = 'equal_size'
