-- The ingested reviews without their batch id.
-- uses: timed_records
SELECT
    file_id,
    record_number AS source_row_number,
    file_name AS source_file,
    field['review_id'] AS review_id,
    field['order_id'] AS order_id,
    CASE WHEN regexp_full_match(field['review_score'], '-?\d{1,9}') THEN field['review_score']::INTEGER END
        AS review_score,
    field['review_comment_title'] AS review_comment_title,
    field['review_comment_message'] AS review_comment_message,
    moment['review_creation_date'] AS review_creation_date,
    moment['review_answer_timestamp'] AS review_answer_timestamp
FROM timed_records
WHERE feed = 'reviews'
