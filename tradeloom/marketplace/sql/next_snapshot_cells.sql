-- The values of the nine sources and of the deliveries.
-- uses: snapshot_cells, landed_records
WITH delivery_columns (feed, names) AS (
    VALUES
        ('orders', [
            'order_id', 'customer_id', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'
        ]),
        ('order_items', [
            'order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'
        ]),
        ('payments', ['order_id', 'payment_sequential', 'payment_value']),
        ('reviews', ['review_id', 'order_id', 'review_score', 'review_creation_date', 'review_answer_timestamp'])
)
SELECT *, false AS is_delivery FROM snapshot_cells
UNION ALL
SELECT feed, file_id || ':' || record_number, name, field[name], true
FROM (SELECT *, unnest(names) AS name FROM landed_records JOIN delivery_columns USING (feed))
