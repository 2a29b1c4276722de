-- uses: order_amount_audit
WITH counted (table_name, rows_checked, found) AS (
    SELECT 'products', count(*), MAP {
        'price_positive': count(*) FILTER (price <= 0),
        'rating_range': count(*) FILTER (rating NOT BETWEEN 1 AND 5),
        'minimum_rows': (count(*) < 500)::BIGINT
    }
    FROM shop_products
    UNION ALL
    SELECT 'users', count(*), MAP {
        'region_present': count(*) - count(region),
        'propensity_range': count(*) FILTER (repeat_propensity NOT BETWEEN 0 AND 1),
        'minimum_rows': (count(*) < 8000)::BIGINT
    }
    FROM shop_users
    UNION ALL
    SELECT 'orders', count(*), MAP {
        'quantity_range': count(*) FILTER (quantity NOT BETWEEN 1 AND 4),
        'gross_equation': (SELECT count(*) FROM order_amount_audit WHERE mismatches LIKE 'gross_amount%'),
        'discount_range': count(*) FILTER (discount_amount < 0 OR discount_amount > gross_amount),
        'status_known': count(*) FILTER (status NOT IN ('completed', 'refunded', 'cancelled')),
        'amounts_fit': (SELECT count(*) FROM order_amount_audit),
        'user_known': (SELECT count(*) FROM shop_orders ANTI JOIN shop_users USING (user_id)),
        'product_known': (SELECT count(*) FROM shop_orders ANTI JOIN shop_products USING (product_id)),
        'date_in_2025': count(*) FILTER (year(order_date) <> 2025),
        'currency_twd': count(*) FILTER (currency <> 'TWD'),
        'minimum_rows': (count(*) < 50000)::BIGINT
    }
    FROM shop_orders
    UNION ALL
    SELECT 'ads', count(*), MAP {
        'clicks_within_impressions': count(*) FILTER (clicks > impressions),
        'conversions_within_clicks': count(*) FILTER (conversions > clicks),
        'amounts_not_negative': count(*) FILTER (least(spend, attributed_revenue) < 0),
        'date_in_2025': count(*) FILTER (year(ad_date) <> 2025),
        'currency_twd': count(*) FILTER (currency <> 'TWD')
    }
    FROM shop_ads
)
SELECT table_name, rule.key AS rule_name, rows_checked, rule.value AS violations,
    if(rule.value = 0, 'passed', 'failed') AS status
FROM (SELECT *, unnest(map_entries(found)) AS rule FROM counted)
