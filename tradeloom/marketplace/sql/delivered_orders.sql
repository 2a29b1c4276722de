-- Delivered orders that have a customer record.
SELECT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date
FROM mk_orders JOIN mk_customers USING (customer_id)
WHERE order_status = 'delivered'
