SELECT order_id, product_id, aisle_id, department_id, eval_set, label,
       [coalesce(CAST(value AS FLOAT), -1) FOR value IN every_value] AS features
FROM (
    SELECT *, [*COLUMNS(* EXCLUDE (order_id, product_id, user_id, aisle_id, department_id, eval_set,
           label))] AS every_value
    FROM ({feature_matrix_b})
)
