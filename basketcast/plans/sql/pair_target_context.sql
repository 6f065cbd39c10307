WITH timeline AS ({_timeline}), latest AS (
    FROM prior_lines JOIN timeline USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_number DESC, order_id DESC) = 1
), targets AS (
    FROM timeline WHERE eval_set IN ('train', 'test')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
)
SELECT user_id, product_id, t.order_id, t.order_dow, t.order_hour_of_day, t.days_since_prior_order,
       t.days_since_prior_order / nullif(mean_gap, 0) AS days_since_ratio,
       abs(t.cum_days - l.cum_days) AS up_days_since_last_order,
       12 - abs(12 - abs(t.order_hour_of_day - l.order_hour_of_day)) AS up_delta_hour_vs_last
FROM latest l
JOIN (SELECT user_id, avg(days_since_prior_order) AS mean_gap FROM basket_orders GROUP BY user_id) USING (user_id)
LEFT JOIN targets t USING (user_id)
