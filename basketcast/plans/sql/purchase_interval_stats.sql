WITH timeline AS ({_timeline}), pairs AS ({previous_products}), points AS (
    SELECT user_id, product_id, order_number, cum_days
    FROM prior_lines JOIN timeline USING (order_id) JOIN pairs USING (user_id, product_id)
    UNION
    SELECT user_id, product_id, order_number, cum_days
    FROM pairs JOIN timeline USING (user_id) WHERE eval_set IN ('train', 'test')
), listed AS (
    SELECT user_id, product_id, list(days ORDER BY order_number)[2:] AS periods
    FROM (SELECT *, cum_days - lag(cum_days) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS days
        FROM points)
    GROUP BY user_id, product_id
)
SELECT *, periods[-1] AS last, periods[-2] AS prev1, periods[-3] AS prev2,
       list_median(list_reverse(periods)[2:]) AS median, list_avg(list_reverse(periods)[2:]) AS mean
FROM listed
