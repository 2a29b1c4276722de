-- uses: mart_business_overview, mart_category_performance
WITH categories AS (
    SELECT category_display_name AS name, sum(merchandise_gmv_brl) AS gmv, sum(orders) AS orders,
        avg(low_rating_rate) AS low
    FROM mart_category_performance
    GROUP BY name
)
SELECT
    'overview' AS page,
    orders || ' delivered orders sold ' || round(merchandise_gmv_brl::DECIMAL(22, 2) * 0.000001, 2)
        || 'M BRL of goods, and '
        || (repeat_purchase_rate * 100)::DECIMAL(9, 1) || '% of buyers came back.' AS sentence
FROM mart_business_overview
UNION ALL
SELECT 'customers', repeat_customers || ' of ' || purchasing_customers || ' buyers ordered at least twice.'
FROM mart_business_overview
UNION ALL
SELECT
    'categories',
    first(name ORDER BY gmv DESC, name) || ' leads with ' || round(max(gmv)::DECIMAL(22, 2) * 0.000001, 2) || 'M BRL.'
FROM categories
UNION ALL
SELECT
    'experience',
    first(name ORDER BY low DESC, name) || ' has the most low ratings, at ' || (max(low) * 100)::DECIMAL(9, 1) || '%.'
FROM categories
WHERE orders >= 1000
