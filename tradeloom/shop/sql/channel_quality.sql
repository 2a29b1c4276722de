-- uses: completed_orders
SELECT
    acquisition_channel,
    count(DISTINCT user_id) AS buyers,
    sum(net_sales) AS net_sales,
    sum(net_sales) / buyers AS revenue_per_buyer
FROM completed_orders JOIN shop_users USING (user_id)
GROUP BY acquisition_channel
