-- uses: landed_records, category_keywords
WITH records AS (
    SELECT
        file_id,
        ['product_id', 'product_name', 'category', 'price', 'rating', 'review_count'] AS names,
        list_has_all(header, names) AS is_complete,
        list_transform(
            names, lambda name: nullif(regexp_replace(field[name], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
        ) AS texts,
        list_transform(
            texts[4:6], lambda t: if(regexp_full_match(t, '[-+]?\d+(\.\d+)?'), try_cast(t AS DECIMAL(38, 24)), NULL)
        ) AS numbers
    FROM landed_records
    WHERE feed = 'product_feed'
),
faults AS (
    SELECT
        file_id,
        list_position([
            NOT is_complete,
            list_count(texts[1:3]) < 3,
            list_count(numbers) < 3,
            count(*) OVER (PARTITION BY file_id, texts[1]) > 1,
            numbers[1] <= 0,
            numbers[2] NOT BETWEEN 0.01 AND 5,
            numbers[3] < 0 OR numbers[3] <> floor(numbers[3]),
            NOT EXISTS (SELECT * FROM category_keywords WHERE regexp_matches(lower(texts[3]), pattern)),
            true
        ], true) AS first_fault
    FROM records
),
files AS (
    SELECT file_id, count(*) AS records, min(first_fault) AS worst, count(*) FILTER (decides) AS deciding
    FROM (SELECT *, first_fault = min(first_fault) OVER (PARTITION BY file_id) AS decides FROM faults)
    GROUP BY file_id
)
SELECT
    file_id,
    coalesce(records, 0) AS record_count,
    coalesce([
        'missing_columns', 'blank_text', 'not_a_number', 'duplicate_id', 'bad_price', 'bad_rating',
        'bad_review_count', 'unmapped_category', 'passed'
    ][worst], 'empty') AS verdict,
    if(worst BETWEEN 2 AND 8, deciding, 0) AS bad_records
FROM landing_files LEFT JOIN files USING (file_id)
WHERE feed = 'product_feed'
