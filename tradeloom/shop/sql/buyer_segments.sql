-- Every buyer's scores and segment under both ways of cutting fifths.
-- uses: completed_orders
WITH buyers AS (
    SELECT user_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency, count(*) AS frequency,
        sum(net_sales) AS monetary
    FROM completed_orders
    GROUP BY user_id
),
scored AS (
    SELECT
        'equal_size' AS method,
        *,
        (6 - ntile(5) OVER (ORDER BY recency, user_id))::INTEGER AS r_score,
        (ntile(5) OVER (ORDER BY frequency, user_id))::INTEGER AS f_score,
        (ntile(5) OVER (ORDER BY monetary, user_id))::INTEGER AS m_score
    FROM buyers
    UNION ALL
    SELECT
        'rank_quantile',
        * EXCLUDE (others),
        (6 - greatest(1, ceil(5 * (row_number() OVER (ORDER BY recency, user_id) - 1) / others)))::INTEGER,
        greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, user_id) - 1) / others))::INTEGER,
        greatest(1, ceil(5 * (row_number() OVER (ORDER BY monetary, user_id) - 1) / others))::INTEGER
    FROM (SELECT *, greatest(count(*) OVER () - 1, 1) AS others FROM buyers)
)
SELECT
    *,
    CASE
        WHEN f_score >= 4 THEN if(r_score >= 4, 'Champions', 'Loyal')
        WHEN r_score <= 2 THEN if(f_score = 3, 'At Risk', 'Hibernating')
        WHEN r_score >= 4 AND f_score <= 2 THEN 'New & Promising'
        ELSE 'Potential Loyalists'
    END AS rfm_segment
FROM scored
