SELECT
    *,
    clicks / nullif(impressions, 0) AS ctr,
    conversions / nullif(clicks, 0) AS cvr,
    spend / nullif(clicks, 0) AS cpc,
    spend / nullif(conversions, 0) AS cpa,
    attributed_revenue * 100 / nullif(spend * 100, 0) AS roas
FROM (
    SELECT
        campaign_id,
        campaign_name,
        channel,
        sum(COLUMNS('^(impressions|clicks|conversions)$'))::BIGINT AS '\1',
        sum(COLUMNS('^(spend|attributed_revenue)$')) AS '\1'
    FROM shop_ads
    GROUP BY campaign_id, campaign_name, channel
)
