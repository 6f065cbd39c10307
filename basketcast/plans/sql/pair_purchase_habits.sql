SELECT user_id, product_id, count(*) AS up_orders, CAST(sum(reordered) AS BIGINT) AS up_reorders,
       avg(add_to_cart_order) AS up_mean_add_to_cart, coalesce(stddev_samp(add_to_cart_order), 0) AS up_std_add_to_cart,
       first(add_to_cart_order ORDER BY order_number, order_id) AS up_first_add_to_cart,
       last(add_to_cart_order ORDER BY order_number, order_id) AS up_last_add_to_cart,
       CAST(sum(add_to_cart_order) AS BIGINT) AS up_sum_pos_in_cart,
       avg(order_dow) AS up_average_dows, coalesce(stddev_samp(order_dow), 0) AS up_std_dows,
       median(order_dow) AS up_median_dows, avg(order_hour_of_day) AS up_average_hour_of_day,
       coalesce(stddev_samp(order_hour_of_day), 0) AS up_std_hour_of_day,
       median(order_hour_of_day) AS up_median_hour_of_day, avg(order_size) AS average_order_size,
       average_order_size - up_mean_add_to_cart AS up_revert_add_to_cart,
       up_mean_add_to_cart / average_order_size AS relative_add_to_cart,
       last(order_id ORDER BY order_number, order_id) AS up_last_order_id
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS order_size FROM ({_purchases}))
GROUP BY user_id, product_id
