SELECT product_id, count(*) AS prod_orders, CAST(sum(reordered) AS BIGINT) AS prod_reorders,
       avg(reordered) AS reorder_ration, avg(add_to_cart_order) AS prod_add_to_card_mean,
       count(DISTINCT user_id) AS prod_users_unq,
       count(DISTINCT user_id) FILTER (reordered = 1) AS prod_users_unq_reordered,
       prod_users_unq_reordered / nullif(prod_users_unq, 0) AS reorder_prob
FROM prior_lines LEFT JOIN basket_orders USING (order_id)
GROUP BY product_id
