WITH entries AS (
    FROM ({_scores})
    UNION ALL
    SELECT order_id, NULL, round(p_none, 12) FROM ({none_probability})
), scores AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY prediction DESC, product_id NULLS LAST) AS place
    FROM entries WHERE prediction > 0.01 QUALIFY place <= 80
), best AS (
    SELECT order_id, min(k) AS best_k, arg_min(alone, k) AS expected_f1
    FROM (FROM ({_expected_hits}) WHERE k > 0 QUALIFY alone >= max(alone) OVER (PARTITION BY order_id) - 1e-12)
    GROUP BY order_id
)
SELECT order_id, CAST(count(*) AS INT) AS n_kept, best_k, expected_f1,
       string_agg(coalesce(CAST(product_id AS VARCHAR), 'None'), ' ' ORDER BY place)
           FILTER (place <= best_k) AS products
FROM scores JOIN best USING (order_id)
GROUP BY order_id, best_k, expected_f1
