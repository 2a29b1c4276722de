-- uses: latest_order_versions
SELECT * EXCLUDE (versions), if(order_id IN (SELECT order_id FROM mk_orders), 'updated', 'inserted') AS merge_action
FROM latest_order_versions
UNION ALL
SELECT *, NULL, 'kept' FROM mk_orders ANTI JOIN latest_order_versions USING (order_id)
