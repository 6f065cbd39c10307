SELECT user_id, count(*) AS n_orders,
       count(*) - count(DISTINCT order_number) AS repeated_numbers,
       max(order_number) - count(DISTINCT order_number) AS missing_numbers,
       count(*) FILTER (order_number = 1 AND days_since_prior_order IS NOT NULL
                        OR order_number != 1 AND days_since_prior_order IS NULL) AS wrong_gaps,
       count(*) FILTER (eval_set IN ('train', 'test')) AS n_targets,
       count(*) FILTER (eval_set IN ('train', 'test') AND order_number < top) AS early_targets
FROM (SELECT *, max(order_number) OVER (PARTITION BY user_id) AS top FROM basket_orders)
GROUP BY user_id
HAVING n_targets != 1 OR repeated_numbers > 0 OR missing_numbers > 0 OR wrong_gaps > 0 OR early_targets > 0
