SELECT order_id, product(1 - prediction) AS p_none FROM scores GROUP BY order_id
