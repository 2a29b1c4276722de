-- Taipei has been eight hours ahead of UTC all year since 1980.
WITH parts AS (
    SELECT
        *,
        regexp_extract(
            regexp_replace(crawl_time, 'Z$', '+00:00'),
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)([-+])([01]\d|2[0-3]):?([0-5]\d)$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS t
    FROM shop_products
)
SELECT
    product_id,
    product_name,
    category,
    price,
    CASE WHEN price > 500 THEN '501+' WHEN price > 300 THEN '301-500' WHEN price > 100 THEN '101-300' ELSE '0-100' END
        AS price_band,
    try_cast(t.clock AS TIMESTAMP)
        + to_minutes(480 - 60 * try_cast(t.sign || t.hours AS INTEGER) - try_cast(t.sign || t.minutes AS INTEGER))
        AS crawl_time
FROM parts
