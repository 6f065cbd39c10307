SELECT order_id, product_id, a.prediction / 2 + b.prediction / 2 AS prediction
FROM ({_scores}) a JOIN ({_second_scores}) b USING (order_id, product_id)
