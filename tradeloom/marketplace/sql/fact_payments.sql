SELECT
    order_id, payment_sequential, payment_type, payment_installments, payment_value AS payment_value_brl,
    'BRL' AS currency_code
FROM mk_payments
