WITH pairs AS (
    SELECT user_id, product_id, count(*) AS n, min(order_number) AS earliest, max(order_number) AS latest
    FROM ({_purchases}) GROUP BY ALL
)
SELECT user_id, product_id, n / n_orders AS up_order_rate, n_orders - latest AS up_orders_since_last_order,
       n / nullif(n_orders - earliest, 0) AS up_order_rate_since_first_order,
       avg(CAST(n > 1 AS INT)) OVER (PARTITION BY user_id) AS user_reorder_probability
FROM pairs JOIN (SELECT user_id, count(*) AS n_orders FROM basket_orders GROUP BY user_id) USING (user_id)
