-- From `scores` and `none_chances`.
SELECT order_id, k AS best_k, with_none, expected_f1,
       array_to_string(list_concat(CASE WHEN with_none THEN ['None'] ELSE [] END, ids[:k]), ' ') AS products
FROM (
    FROM (FROM ({_f1_curve}) QUALIFY expected_f1 >= max(expected_f1) OVER (PARTITION BY order_id) - 1e-12)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY with_none DESC, k) = 1
)
JOIN (
    SELECT order_id, list(CAST(product_id AS VARCHAR) ORDER BY prediction DESC, product_id) AS ids FROM scores
    GROUP BY order_id
) USING (order_id)
