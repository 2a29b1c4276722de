-- The items of delivered orders, with the distance from seller to buyer where both points are known.
-- uses: delivered_orders, dim_seller, dim_geography
SELECT
    i.*,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_km
FROM mk_order_items i
JOIN delivered_orders USING (order_id)
JOIN dim_seller USING (seller_id)
JOIN dim_geography a ON a.zip_code_prefix = seller_zip_code_prefix AND a.latitude IS NOT NULL
JOIN dim_geography b ON b.zip_code_prefix = customer_zip_code_prefix AND b.latitude IS NOT NULL
