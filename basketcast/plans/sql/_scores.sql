SELECT DISTINCT order_id, product_id, prediction FROM main_scores
WHERE isfinite(prediction) AND prediction BETWEEN 0 AND 1
