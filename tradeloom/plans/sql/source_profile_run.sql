-- uses: snapshot_cells, key_profile
WITH whole_rows AS (
    SELECT source_name, list(value ORDER BY column_name) AS cells FROM snapshot_cells GROUP BY source_name, row_id
)
SELECT
    source_name,
    count(*) AS row_count,
    max(len(cells))::INTEGER AS column_count,
    sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
    count(*) - count(DISTINCT cells) AS duplicate_excess,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    (SELECT count(*) FROM key_profile k WHERE k.source_name = r.source_name AND unique_non_null)::INTEGER AS unique_keys
FROM (SELECT *, count(*) OVER (PARTITION BY source_name, cells) AS copies FROM whole_rows) r
GROUP BY source_name
