SELECT order_id, count(*) AS n_scores, sum(prediction) AS expected_items, product(1 - prediction) AS p_none
FROM ({_scores})
GROUP BY order_id
