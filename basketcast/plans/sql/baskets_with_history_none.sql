WITH scores AS ({_scores}), follow_ups AS (
    SELECT user_id, order_id, bool_and(reordered = 0) AS nothing_reordered
    FROM ({_purchases}) WHERE eval_set = 'prior' AND order_number > 1 GROUP BY ALL
), none_chances AS (
    SELECT order_id, coalesce(share, p_none) AS p_none
    FROM ({_none_chances})
    LEFT JOIN basket_orders USING (order_id)
    LEFT JOIN (SELECT user_id, avg(CAST(nothing_reordered AS INT)) AS share FROM follow_ups GROUP BY user_id)
        USING (user_id)
)
FROM ({_best_baskets}) JOIN none_chances USING (order_id)
