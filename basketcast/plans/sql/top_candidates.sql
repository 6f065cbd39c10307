SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY prediction DESC, product_id) AS INT) AS score_rank
FROM ({_scores})
WHERE prediction > 0.01
QUALIFY score_rank <= 80
