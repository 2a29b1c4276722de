WITH derived AS (
    SELECT
        order_id,
        status,
        quantity::BIGINT * unit_price::DECIMAL(19, 2) AS expected_gross,
        if(status = 'completed', expected_gross - discount_amount, 0) AS expected_net_sales,
        if(status = 'refunded', expected_gross - discount_amount, 0) AS expected_refund,
        if(status = 'completed', cost, 0) AS expected_cost,
        concat_ws(
            ',',
            if(gross_amount = expected_gross, NULL, 'gross_amount'),
            if(net_sales = expected_net_sales, NULL, 'net_sales'),
            if(refund_amount = expected_refund, NULL, 'refund_amount'),
            if(cost = expected_cost, NULL, 'cost')
        ) AS mismatches
    FROM shop_orders
)
SELECT * FROM derived WHERE mismatches <> ''
