WITH banded AS (
    SELECT
        *,
        CASE WHEN price > 500 THEN '501+' WHEN price > 300 THEN '301-500' WHEN price > 100 THEN '101-300'
            ELSE '0-100' END
            AS price_band
    FROM shop_products
),
raw AS (
    SELECT
        product_id,
        category,
        price_band,
        count(*) OVER (PARTITION BY category) AS c,
        count(*) OVER (PARTITION BY category, price_band) AS b,
        ln(1 + greatest(sold_count, 0)::DOUBLE) AS s,
        ln(1 + greatest(review_count, 0)::DOUBLE) AS v,
        rating::DOUBLE AS r
    FROM banded
),
scaled AS (
    SELECT
        *,
        coalesce((s - min(s) OVER ()) / nullif(max(s) OVER () - min(s) OVER (), 0), 0) AS sold,
        coalesce((v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0), 0) AS reviewed,
        coalesce((r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0), 0) AS rated,
        coalesce((c - min(c) OVER ()) / nullif(max(c) OVER () - min(c) OVER (), 0), 0) AS rivals,
        coalesce((b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0), 0) AS close_rivals
    FROM raw
)
SELECT
    product_id,
    category,
    price_band,
    c AS category_count,
    b AS band_count,
    round_even(100 * (0.50 * sold + 0.20 * rated + 0.30 * reviewed), 2)::DECIMAL(6, 2) AS hot_score,
    round_even(
        100 * (0.65 * (0.65 * sold + 0.35 * reviewed) + 0.35 * (1 - (0.55 * rivals + 0.45 * close_rivals))), 2
    )::DECIMAL(6, 2) AS opportunity_score
FROM scaled
