WITH sightings AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        geolocation_lat AS lat,
        geolocation_lng AS lng,
        geolocation_city AS city,
        geolocation_state AS state,
        count(*) AS copies
    FROM mk_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY ALL
),
voted AS (
    SELECT
        *,
        count(city) OVER (PARTITION BY zip_code_prefix, city) AS city_votes,
        count(state) OVER (PARTITION BY zip_code_prefix, state) AS state_votes
    FROM sightings
)
SELECT
    zip_code_prefix,
    CAST(sum(copies) AS BIGINT) AS source_rows,
    count(*) AS distinct_rows,
    median(lat) FILTER (isfinite(lat) AND isfinite(lng)) AS latitude,
    median(lng) FILTER (isfinite(lat) AND isfinite(lng)) AS longitude,
    first(city ORDER BY city_votes DESC, city) AS representative_city,
    first(state ORDER BY state_votes DESC, state) AS representative_state
FROM voted
GROUP BY zip_code_prefix
