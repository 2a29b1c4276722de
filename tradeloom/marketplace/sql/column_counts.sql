-- The column profile without its type names.
-- uses: snapshot_cells
SELECT
    source_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS missing,
    missing / row_count AS missing_rate,
    count(DISTINCT value) AS distinct_non_null
FROM snapshot_cells
GROUP BY source_name, column_name
