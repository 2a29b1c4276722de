WITH parents AS (
    SELECT 'items_per_order' AS relation,
        (SELECT count(*) FROM mk_order_items c WHERE c.order_id = o.order_id) AS children
    FROM mk_orders o
    UNION ALL
    SELECT 'payments_per_order', (SELECT count(*) FROM mk_payments c WHERE c.order_id = o.order_id) FROM mk_orders o
    UNION ALL
    SELECT 'reviews_per_order', (SELECT count(*) FROM mk_reviews c WHERE c.order_id = o.order_id) FROM mk_orders o
    UNION ALL
    SELECT 'records_per_person', count(*) FROM mk_customers GROUP BY customer_unique_id
)
SELECT
    relation,
    count(children) AS parents,
    count(*) FILTER (children = 0) AS with_none,
    count(*) FILTER (children = 1) AS with_one,
    count(*) FILTER (children > 1) AS with_many,
    coalesce(max(children), 0) AS max_children
FROM (VALUES ('items_per_order'), ('payments_per_order'), ('reviews_per_order'),
    ('records_per_person')) names (relation)
LEFT JOIN parents USING (relation)
GROUP BY relation
