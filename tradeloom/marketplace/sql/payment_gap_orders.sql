WITH totals AS (
    SELECT
        order_id,
        (SELECT coalesce(sum(price), 0) FROM mk_order_items c WHERE c.order_id = o.order_id) AS merchandise_gmv_brl,
        (SELECT coalesce(sum(freight_value), 0) FROM mk_order_items c WHERE c.order_id = o.order_id)
            AS freight_value_brl,
        (SELECT coalesce(sum(payment_value), 0) FROM mk_payments c WHERE c.order_id = o.order_id) AS paid_value_brl,
        (SELECT count(*) FROM mk_payments c WHERE c.order_id = o.order_id) AS payment_records
    FROM mk_orders o
    WHERE order_status = 'delivered'
)
SELECT *, paid_value_brl - merchandise_gmv_brl - freight_value_brl AS gap_brl FROM totals WHERE gap_brl <> 0
