SELECT *, CASE WHEN eval_set = 'test' THEN NULL
               WHEN EXISTS (FROM train_lines t WHERE t.order_id = c.order_id AND t.product_id = c.product_id) THEN 1
               ELSE 0 END AS label
FROM ({_candidates}) c
