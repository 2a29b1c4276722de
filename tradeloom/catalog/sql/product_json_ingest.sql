-- uses: landed_text
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS line_number, unnest(parts) AS line
    FROM (SELECT file_id, string_split(text, chr(10)) AS parts FROM landed_text WHERE feed = 'product_api')
),
parsed AS (
    SELECT
        file_id,
        line_number,
        CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS document,
        ['id', 'name', 'category', 'price', 'sold_count', 'rating', 'review_count', 'shop_name', 'location'] AS keys
    FROM lines
    WHERE line <> ''
),
judged AS (
    SELECT
        *,
        list_filter(keys, lambda key: NOT list_contains(json_keys(document), key)) AS absent,
        list_filter(keys, lambda key: NOT (
            json_type(document, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR json_type(document, key) = 'VARCHAR' AND (
                key NOT IN ('price', 'sold_count', 'rating', 'review_count')
                OR regexp_full_match(json_extract_string(document, key), '[-+]?\d+(\.\d+)?')
            )
        )) AS unusable,
        CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN len(absent) > 0 THEN 'missing_fields'
            WHEN len(unusable) > 0 THEN 'bad_value'
            ELSE 'accepted'
        END AS status,
        if(status = 'accepted', document, NULL) AS good
    FROM parsed
)
SELECT
    file_id,
    line_number,
    status,
    if(status = 'missing_fields', array_to_string(absent, ','), NULL) AS missing_fields,
    json_extract_string(good, 'id') AS product_id,
    json_extract_string(good, 'name') AS product_name,
    json_extract_string(good, 'category') AS category,
    json_extract_string(good, 'price')::DOUBLE AS price,
    trunc(json_extract_string(good, 'sold_count')::DOUBLE)::BIGINT AS sold_count,
    json_extract_string(good, 'rating')::DOUBLE AS rating,
    trunc(json_extract_string(good, 'review_count')::DOUBLE)::BIGINT AS review_count,
    json_extract_string(good, 'shop_name') AS shop_name,
    json_extract_string(good, 'location') AS location
FROM judged
