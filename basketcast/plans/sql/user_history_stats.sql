WITH past AS (
    SELECT user_id, max(order_number) AS user_orders, coalesce(sum(days_since_prior_order), 0) AS user_order_starts_at,
           avg(days_since_prior_order) AS user_mean_days_since_prior,
           median(days_since_prior_order) AS user_median_days_since_prior
    FROM basket_orders WHERE eval_set = 'prior' GROUP BY user_id
), bought AS (
    SELECT user_id, count(*) AS user_total_products, count(DISTINCT product_id) AS user_distinct_products,
           avg(reordered) AS user_reorder_ratio
    FROM ({_purchases}) GROUP BY user_id
)
SELECT *, user_total_products / user_orders AS user_average_basket FROM past JOIN bought USING (user_id)
