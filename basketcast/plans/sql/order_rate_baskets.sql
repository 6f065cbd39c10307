SELECT order_id, user_id, eval_set, count(*) FILTER (5 * n > m) AS n_products,
       coalesce(string_agg(product_id, ' ' ORDER BY product_id) FILTER (5 * n > m), 'None') AS products
FROM ({_candidates})
JOIN (SELECT user_id, product_id, count(*) AS n FROM ({_purchases}) GROUP BY ALL) USING (user_id, product_id)
JOIN (SELECT user_id, max(order_number) AS m FROM basket_orders WHERE eval_set = 'prior' GROUP BY user_id)
    USING (user_id)
GROUP BY order_id, user_id, eval_set
