SELECT order_id, product_id, user_id, eval_set
FROM basket_orders JOIN ({previous_products}) USING (user_id)
WHERE eval_set IN ('train', 'test')
