-- uses: buyer_segments
SELECT *, CASE WHEN frequency IS NULL THEN 'No Purchase' WHEN frequency = 1 THEN 'New' ELSE 'Repeat' END
    AS customer_type
FROM (SELECT user_id FROM shop_users)
LEFT JOIN (SELECT * EXCLUDE (method) FROM buyer_segments WHERE method = 'rank_quantile') USING (user_id)
