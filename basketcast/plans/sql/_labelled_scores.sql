SELECT s.*, CAST(EXISTS (FROM train_lines t
       WHERE t.order_id = s.order_id AND t.product_id = s.product_id) AS INT) AS label
FROM (SELECT 'main' AS model, * FROM ({_scores}) UNION ALL SELECT 'second', * FROM ({_second_scores})) s
WHERE order_id IN (SELECT order_id FROM train_lines)
