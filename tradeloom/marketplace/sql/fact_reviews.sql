SELECT r.review_id || ':' || order_id AS review_id, r.review_id AS source_review_id, * EXCLUDE (review_id)
FROM mk_reviews r
