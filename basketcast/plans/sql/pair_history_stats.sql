WITH pairs AS (
    SELECT user_id, product_id, count(*) AS up_orders, min(order_number) AS up_first_order,
           max(order_number) AS up_last_order,
           avg(add_to_cart_order) AS up_mean_cart_position, median(add_to_cart_order) AS up_median_cart_position,
           avg(days_since_prior_order) AS days_since_prior_order_mean,
           median(days_since_prior_order) AS days_since_prior_order_median,
           avg(order_dow) AS order_dow_mean, median(order_dow) AS order_dow_median,
           avg(order_hour_of_day) AS order_hour_of_day_mean, median(order_hour_of_day) AS order_hour_of_day_median,
           avg(order_size - add_to_cart_order) AS add_to_cart_order_inverted_mean,
           median(order_size - add_to_cart_order) AS add_to_cart_order_inverted_median,
           avg(add_to_cart_order / order_size) AS add_to_cart_order_relative_mean,
           median(add_to_cart_order / order_size) AS add_to_cart_order_relative_median,
           CAST(sum(reordered) AS BIGINT) AS reordered_sum
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS order_size FROM ({_purchases}))
    GROUP BY user_id, product_id
)
SELECT pairs.*, (reordered_sum + 1) / up_orders AS user_product_reordered_ratio, up_orders / m AS up_order_rate,
       m - up_last_order AS up_orders_since_last_order,
       m / nullif(m - up_first_order + 1, 0) AS up_order_rate_since_first_order
FROM pairs
LEFT JOIN (SELECT user_id, max(order_number) AS m FROM basket_orders WHERE eval_set = 'prior' GROUP BY user_id)
    USING (user_id)
