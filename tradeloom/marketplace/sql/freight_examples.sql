-- What the freight model learns from.
-- uses: item_distances
SELECT
    product_weight_g / 1000 AS weight_kg,
    product_length_cm * product_height_cm * product_width_cm / 1000 AS volume_l,
    price::DOUBLE AS price,
    distance_km / 1000 AS distance_1000km,
    freight_value::DOUBLE AS freight
FROM item_distances JOIN mk_products USING (product_id)
WHERE isfinite(weight_kg) AND isfinite(volume_l)
