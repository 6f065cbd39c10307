WITH per_order AS (
    SELECT i, order_id, count(*) FILTER (prediction > i / 98) AS chosen, count(*) FILTER (label = 1) AS bought,
           count(*) FILTER (prediction > i / 98 AND label = 1) AS hits
    FROM ({_labelled_scores}), range(50) steps(i)
    WHERE model = 'main'
    GROUP BY i, order_id
)
SELECT CAST(steps.i AS INT) AS i, steps.i / 98 AS threshold, count(order_id) AS n_orders,
       count(*) FILTER (chosen = 0) AS n_empty, avg(2 * hits / greatest(chosen + bought, 1)) AS mean_f1
FROM range(50) steps(i) LEFT JOIN per_order USING (i)
GROUP BY steps.i
