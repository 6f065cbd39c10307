SELECT order_id, threshold, count(*) FILTER (prediction > threshold) AS n_products,
       coalesce(string_agg(product_id, ' ' ORDER BY product_id) FILTER (prediction > threshold), 'None') AS products
FROM ({_scores}), (SELECT threshold FROM ({threshold_sweep}) WHERE is_best)
WHERE order_id NOT IN (SELECT order_id FROM train_lines)
GROUP BY order_id, threshold
