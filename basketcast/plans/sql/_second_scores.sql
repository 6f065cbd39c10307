SELECT DISTINCT order_id, product_id, prediction FROM second_scores
WHERE isfinite(prediction) AND prediction BETWEEN 0 AND 1
