-- Delivered item, payment and review records, and whether each is good.
-- uses: landed_records, orders_upsert, dim_seller
WITH needed (feed, texts, wholes, amounts, times) AS (
    VALUES
        ('order_items', ['order_id'], ['order_item_id'], ['price', 'freight_value'], ['shipping_limit_date']),
        ('payments', ['payment_type'], ['payment_sequential', 'payment_installments'], ['payment_value'], []),
        ('reviews', ['review_id'], ['review_score'], [], ['review_creation_date', 'review_answer_timestamp'])
)
SELECT
    feed,
    field,
    [epoch_us(modified_at), file_id, record_number] AS version,
    coalesce(
        NOT list_contains(list_transform(
            list_transform(texts, lambda name: field[name] IS NOT NULL)
            || list_transform(wholes, lambda name:
                regexp_full_match(field[name], '[-+]?\d+(\.0+)?') AND try_cast(field[name] AS INTEGER) >= 0)
            || list_transform(amounts, lambda name:
                regexp_full_match(field[name], '[-+]?\d+(\.\d\d?0*)?') AND try_cast(field[name] AS DECIMAL(12, 2)) >= 0)
            || list_transform(times, lambda name:
                regexp_full_match(field[name], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND try_cast(field[name] AS TIMESTAMP) IS NOT NULL),
            lambda holds: coalesce(holds, false)
        ), false)
        AND field['order_id'] IN (SELECT order_id FROM orders_upsert)
        AND (feed <> 'reviews' OR try_cast(field['review_score'] AS INTEGER) BETWEEN 1 AND 5)
        AND (feed <> 'order_items' OR field['product_id'] IN (SELECT product_id FROM mk_products)
            AND field['seller_id'] IN (SELECT seller_id FROM dim_seller)),
        false
    ) AS good
FROM landed_records JOIN needed USING (feed)
