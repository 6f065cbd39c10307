FROM (SELECT order_id, list(product_id ORDER BY add_to_cart_order, product_id) AS products FROM prior_lines
    GROUP BY order_id)
JOIN basket_orders USING (order_id)
