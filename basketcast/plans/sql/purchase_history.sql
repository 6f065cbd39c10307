SELECT * EXCLUDE (product_name), count(*) OVER (PARTITION BY order_id) AS order_size,
       order_size - add_to_cart_order AS add_to_cart_order_inverted,
       add_to_cart_order / order_size AS add_to_cart_order_relative
FROM prior_lines LEFT JOIN basket_orders USING (order_id) LEFT JOIN products USING (product_id)
