SELECT * FROM prior_lines JOIN basket_orders USING (order_id)
