SELECT
    *,
    if(customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM mk_geolocation), 'matched', 'unmatched')
        AS geography_match_status
FROM mk_customers
