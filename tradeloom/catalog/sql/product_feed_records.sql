-- Every record of the product feed with its cleaned fields and, unless it is accepted, a reason.
-- uses: landed_records
WITH slugged AS (
    SELECT *, list_transform(header, lambda name: trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_'))
        AS names
    FROM landed_records
    WHERE feed = 'product_feed'
),
located AS (
    SELECT
        *,
        list_transform(
            [
                ['product_id', 'id', 'asin', 'sku', 'model_number'],
                ['product_name', 'name', 'title', 'product'],
                ['category', 'product_category', 'main_category', 'breadcrumbs'],
                ['price', 'discounted_price', 'price_value', 'unit_price', 'actual_price'],
                ['rating', 'review_score', 'rating_stars', 'average_rating'],
                ['review_count', 'rating_count', 'ratings_count', 'num_reviews']
            ],
            lambda aliases: list_position(names, list_filter(aliases, lambda alias: list_contains(names, alias))[1])
        ) AS places
    FROM slugged
),
cleaned AS (
    SELECT
        file_id,
        record_number,
        list_count(places) = 6 AS is_mapped,
        list_transform(
            places[1:3], lambda p: nullif(regexp_replace(fields[p], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
        ) AS texts,
        list_transform(
            places[4:6], lambda p: nullif(regexp_extract(replace(fields[p], ',', ''), '[-+]?\d+(\.\d+)?'), '')
        ) AS digits,
        list_transform(digits, lambda number: try_cast(number AS DECIMAL(36, 24))) AS numbers
    FROM located
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT is_mapped THEN 'unmapped_columns'
            WHEN list_count(digits) < 3 THEN 'no_number'
            WHEN list_count(texts) < 3 THEN 'blank_text'
            WHEN (
                numbers[1] > 0 AND numbers[1] < 1000000000 AND numbers[2] > 0 AND numbers[2] <= 5
                AND numbers[3] BETWEEN 0 AND 999999999 AND numbers[3] = floor(numbers[3])
            ) IS NOT TRUE THEN 'out_of_range'
        END AS fault,
        list_transform(numbers, lambda n: round(n, 2) - if(n % 0.02 = 0.005, 0.01, 0)) AS half_to_even
    FROM cleaned
)
SELECT
    if(is_mapped, texts[1], NULL) AS product_id,
    texts[2] AS product_name,
    texts[3] AS category,
    try_cast(half_to_even[1] AS DECIMAL(12, 2)) AS price,
    try_cast(half_to_even[2] AS DECIMAL(3, 2)) AS rating,
    try_cast(numbers[3] AS INTEGER) AS review_count,
    file_id,
    record_number,
    coalesce(
        fault, if(row_number() OVER (PARTITION BY texts[1], fault ORDER BY file_id, record_number) > 1, 'duplicate_id',
            NULL)
    ) AS reason
FROM judged
