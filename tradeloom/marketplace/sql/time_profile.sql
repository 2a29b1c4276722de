-- uses: snapshot_cells
SELECT
    source_name,
    column_name,
    count(value) AS valid_rows,
    count(*) - count(value) AS missing_rows,
    min(try_cast(value AS TIMESTAMP)) AS min_time,
    max(try_cast(value AS TIMESTAMP)) AS max_time
FROM snapshot_cells
WHERE regexp_matches(column_name, '_(timestamp|at|date)$')
GROUP BY source_name, column_name
