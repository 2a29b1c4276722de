-- uses: users_with_rfm
WITH actions (segment, action) AS (
    VALUES
        ('Champions', '重点维护'), ('Loyal', '会员深化'), ('Potential Loyalists', '促进复购'),
        ('New & Promising', '首购培育'), ('At Risk', '流失召回'), ('Hibernating', '低成本唤醒'),
        ('未购买 / 未分群', '未购买用户培育')
),
cells AS (
    SELECT
        coalesce(region, '(blank)') AS region,
        segment,
        action,
        count(*) AS registered_users,
        count(*) FILTER (frequency = 1) AS new_customers,
        count(*) FILTER (frequency > 1) AS repeat_customers,
        avg(recency) AS average_recency,
        avg(frequency) AS average_frequency,
        avg(monetary) AS average_monetary,
        coalesce(sum(monetary), 0) AS net_sales
    FROM users_with_rfm JOIN shop_users USING (user_id) JOIN actions ON segment = coalesce(rfm_segment, '未购买 / 未分群')
    GROUP BY ALL
)
SELECT
    *,
    (sum(if(segment = 'Champions', registered_users, 0)) OVER whole_region)::BIGINT AS region_champions,
    (sum(if(segment = 'At Risk', registered_users, 0)) OVER whole_region)::BIGINT AS region_at_risk,
    sum(if(segment = 'Champions', net_sales, 0)) OVER whole_region AS region_champion_sales
FROM cells
WINDOW whole_region AS (PARTITION BY region)
