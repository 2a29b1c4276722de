-- Order and review records, with `moment` mapping column names to the valid times among the fields.
-- uses: landed_records
SELECT
    *,
    map(header, list_transform(header, lambda name: CASE
        WHEN regexp_full_match(field[name], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(field[name] AS TIMESTAMP)
    END)) AS moment
FROM landed_records
WHERE feed IN ('orders', 'reviews')
