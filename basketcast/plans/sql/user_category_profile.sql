SELECT level, user_id, category_id, CAST(sum(reordered) AS BIGINT) AS reorders,
       avg(add_to_cart_order) AS mean_add_to_cart, coalesce(stddev_samp(add_to_cart_order), 0) AS std_add_to_cart,
       last(add_to_cart_order ORDER BY order_number, order_id, add_to_cart_order) AS last_add_to_cart,
       count(DISTINCT order_id) AS nb_orders
FROM ({_purchases}) JOIN ({_categories}) USING (product_id)
GROUP BY level, user_id, category_id
