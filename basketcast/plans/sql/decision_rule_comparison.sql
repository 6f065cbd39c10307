WITH truth AS (
    SELECT order_id, coalesce(list(DISTINCT CAST(product_id AS VARCHAR)) FILTER (reordered = 1), ['None']) AS wanted
    FROM train_lines GROUP BY order_id
), predicted AS (
    SELECT 'expected_f1' AS rule, order_id, string_split(products, ' ') AS items FROM ({expected_f1_baskets})
    UNION ALL
    SELECT 'threshold', order_id, coalesce(list(CAST(product_id AS VARCHAR)) FILTER (prediction > threshold), ['None'])
    FROM ({_scores}), (SELECT threshold FROM ({threshold_sweep}) WHERE is_best)
    GROUP BY order_id
)
SELECT rule, count(*) AS n_orders, avg(2 * len(list_intersect(items, wanted)) / (len(items) + len(wanted))) AS mean_f1,
       avg(len([item FOR item IN items IF item != 'None'])) AS mean_products,
       count(*) FILTER (list_contains(items, 'None')) AS n_none
FROM predicted JOIN truth USING (order_id)
GROUP BY rule
