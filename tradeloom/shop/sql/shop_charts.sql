-- uses: monthly_kpi, product_scores, measure_segments
WITH points (chart, label, figures) AS (
    SELECT 'months', month_key, MAP {
        'net_sales': any_value(net_sales), 'gross_profit': any_value(gross_profit), 'spend': coalesce(sum(spend), 0),
        'roas': sum(attributed_revenue) / nullif(sum(spend), 0)
    }
    FROM monthly_kpi LEFT JOIN shop_ads ON strftime(ad_date, '%Y-%m') = month_key
    GROUP BY month_key
    UNION ALL
    SELECT 'categories', coalesce(category, '(blank)'), MAP {
        'net_sales': sum(net_sales * sold)::DOUBLE,
        'gross_margin': sum((net_sales - cost) * sold) / nullif(sum(net_sales * sold), 0),
        'units_sold': sum(quantity * sold)
    }
    FROM (SELECT *, (status = 'completed')::INTEGER AS sold FROM shop_orders) LEFT JOIN shop_products USING (product_id)
    GROUP BY category
    UNION ALL
    SELECT 'price_bands', price_band, MAP {
        'product_count': count(*), 'high_opportunity_products': count(*) FILTER (opportunity_score >= 70)
    }
    FROM product_scores
    GROUP BY price_band
    UNION ALL
    SELECT 'segments', segment,
        MAP {'registered_users': sum(registered_users)::DOUBLE, 'customer_sales': sum(net_sales)}
    FROM measure_segments
    GROUP BY segment
    UNION ALL
    SELECT 'regions', coalesce(region, '(blank)'), MAP {'registered_users': count(*)} FROM shop_users GROUP BY region
    UNION ALL
    SELECT 'channels', channel, MAP {
        'spend': sum(spend)::DOUBLE, 'conversions': sum(conversions), 'cpa': sum(spend) / nullif(sum(conversions), 0),
        'roas': sum(attributed_revenue) / nullif(sum(spend), 0)
    }
    FROM shop_ads
    GROUP BY channel
)
SELECT chart, label, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value FROM points
