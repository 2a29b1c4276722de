SELECT
    order_id, order_item_id, product_id, seller_id, price AS price_brl, freight_value AS freight_value_brl,
    shipping_limit_date, 'BRL' AS currency_code
FROM mk_order_items
