SELECT campaign_id, campaign_name, total AS spend, revenue / nullif(total, 0) AS roas
FROM (SELECT campaign_id, campaign_name, sum(spend) AS total, sum(attributed_revenue) AS revenue FROM shop_ads
    GROUP BY ALL)
QUALIFY total * count(*) OVER () > sum(total) OVER () AND roas < 2
