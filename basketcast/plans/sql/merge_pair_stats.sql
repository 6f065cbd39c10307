SELECT user_id, product_id, count(*) AS up_orders, CAST(sum(reordered) AS BIGINT) AS reordered_sum,
       min(order_number) AS up_first_order, max(order_number) AS up_last_order,
       avg(add_to_cart_order) AS up_mean_cart_position,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT *, false AS is_new FROM prior_lines UNION ALL SELECT *, true FROM train_lines)
JOIN basket_orders USING (order_id)
GROUP BY user_id, product_id
