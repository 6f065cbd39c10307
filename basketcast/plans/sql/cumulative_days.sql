SELECT order_id, user_id, order_number, cum_days,
       order_number = max(order_number) OVER (PARTITION BY user_id) AS is_last
FROM ({_timeline})
