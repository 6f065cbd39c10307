WITH per_order AS (
    SELECT order_number, bought, coalesce(offers, 0) AS offers, coalesce(hits, 0) AS hits
    FROM basket_orders
    JOIN (SELECT order_id, count(DISTINCT product_id) AS bought FROM train_lines GROUP BY order_id) USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS offers, sum(label) AS hits FROM ({labelled_candidates}) GROUP BY order_id)
        USING (order_id)
    WHERE eval_set = 'train'
)
SELECT order_number, count(*) AS n_orders, CAST(sum(offers) AS BIGINT) AS n_candidates,
       CAST(sum(bought) AS BIGINT) AS n_bought, CAST(sum(hits) AS BIGINT) AS n_hits,
       count(*) FILTER (hits = 0) AS n_none_orders, n_hits / n_bought AS coverage,
       n_hits / nullif(n_candidates, 0) AS label_rate
FROM per_order
GROUP BY order_number
