-- uses: seller_records
WITH sellers AS (
    SELECT
        seller_id,
        CASE WHEN regexp_full_match(seller_zip_code_prefix, '\d{1,9}')
            THEN CAST(seller_zip_code_prefix AS BIGINT) END AS seller_zip_code_prefix,
        seller_city,
        seller_state
    FROM seller_records
    WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY file_id, record_number) = 1
)
SELECT
    *,
    if(seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM mk_geolocation), 'matched', 'unmatched')
        AS geography_match_status
FROM sellers
