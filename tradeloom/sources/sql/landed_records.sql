-- Every CSV record, with `field` mapping its file's column names to its values.
-- uses: landed_rows
SELECT r.*, h.fields AS header, map(h.fields, list_resize(r.fields, len(h.fields))) AS field
FROM landed_rows r
JOIN landed_rows h ON h.file_id = r.file_id AND h.record_number = 0
WHERE r.record_number > 0
