SELECT *, net_sales - cost AS profit, strftime(order_date, '%Y-%m') AS month_key FROM shop_orders
WHERE status = 'completed'
