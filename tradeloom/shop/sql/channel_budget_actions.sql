WITH channels AS (
    SELECT
        *,
        clicks / nullif(impressions, 0) AS ctr,
        conversions / nullif(clicks, 0) AS cvr,
        spend / nullif(clicks, 0) AS cpc,
        spend / nullif(conversions, 0) AS cpa,
        attributed_revenue * 100 / nullif(spend * 100, 0) AS roas
    FROM (
        SELECT
            strftime(ad_date, '%Y-%m') AS month_key,
            channel,
            sum(COLUMNS('^(impressions|clicks|conversions)$'))::BIGINT AS '\1',
            sum(COLUMNS('^(spend|attributed_revenue)$')) AS '\1'
        FROM shop_ads
        GROUP BY month_key, channel
    )
),
ranked AS (
    SELECT
        month_key,
        channel,
        dense_rank() OVER (PARTITION BY month_key ORDER BY roas DESC) AS roas_rank,
        row_number() OVER (PARTITION BY month_key, roas ORDER BY channel) AS among_ties,
        row_number() OVER (PARTITION BY month_key ORDER BY roas, channel) AS from_bottom
    FROM channels
    WHERE roas IS NOT NULL
)
SELECT
    c.*,
    roas_rank,
    (roas_rank = 1 AND among_ties = 1) IS TRUE AS is_increase,
    (roas_rank = 2 AND among_ties = 1) IS TRUE AS is_watch,
    (from_bottom = 1) IS TRUE AS is_reduce
FROM channels c LEFT JOIN ranked USING (month_key, channel)
