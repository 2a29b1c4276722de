-- The fields of every CSV row. The header has record number 0.
-- uses: landed_text
WITH files AS (
    SELECT
        * EXCLUDE (content, text),
        list_filter(
            list_transform(
                regexp_extract_all(text || chr(10), '(?:"(?:[^"]|"")*")?[^,\n]*(?:,(?:"(?:[^"]|"")*")?[^,\n]*)*\n'),
                lambda line: regexp_replace(line, '\r?\n$', '')
            ),
            lambda line: line <> ''
        ) AS lines
    FROM landed_text
    WHERE feed <> 'product_api'
),
numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) AS line FROM files
)
SELECT
    * EXCLUDE (line),
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) AS fields
FROM numbered
