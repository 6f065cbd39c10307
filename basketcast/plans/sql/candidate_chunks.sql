WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY order_id) - 1 AS number FROM ({labelled_candidates})
)
SELECT order_id, product_id, eval_set, label,
       CAST(least(number // (SELECT greatest(count(DISTINCT order_id) // 8, 1) FROM numbered), 7) AS INT) AS chunk
FROM numbered
