-- uses: mart_business_overview, mart_monthly_performance, mart_category_performance, mart_customer_segments
WITH points (chart, label, figures) AS (
    SELECT 'headline', NULL, MAP {
        'merchandise_gmv': merchandise_gmv_brl, 'orders': orders, 'purchasing_customers': purchasing_customers,
        'repeat_customers': repeat_customers, 'aov': aov_brl, 'repeat_purchase_rate': repeat_purchase_rate,
        'review_score': average_review_score, 'canceled_orders': canceled_orders, 'cancel_rate': cancel_rate,
        'freight_value': freight_value_brl, 'freight_ratio': freight_value_brl / nullif(merchandise_gmv_brl, 0)
    }
    FROM mart_business_overview
    UNION ALL
    SELECT 'months', month_key, MAP {
        'monthly_gmv': merchandise_gmv_brl, 'monthly_orders': orders, 'monthly_review_score': average_review_score,
        'monthly_cancel_rate': cancel_rate
    }
    FROM mart_monthly_performance
    UNION ALL
    SELECT 'categories', category_display_name, MAP {
        'category_gmv': sum(merchandise_gmv_brl)::DOUBLE, 'category_orders': sum(orders),
        'category_units': sum(units_sold), 'category_item_price': avg(average_item_price_brl),
        'category_freight': sum(freight_value_brl),
        'category_freight_ratio': sum(freight_value_brl) / nullif(sum(merchandise_gmv_brl), 0),
        'category_review_score': avg(average_review_score), 'category_low_rating_rate': avg(low_rating_rate)
    }
    FROM mart_category_performance
    GROUP BY category_display_name
    UNION ALL
    SELECT 'segments', rfm_segment, MAP {
        'rfm_customers': customers, 'rfm_repeat_customers': repeat_customers, 'rfm_repeat_rate': repeat_purchase_rate,
        'rfm_average_recency': average_recency_days, 'rfm_average_frequency': average_frequency,
        'rfm_average_monetary': average_monetary_value_brl, 'rfm_monetary': total_monetary_value_brl
    }
    FROM mart_customer_segments
)
SELECT chart, label, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value FROM points
