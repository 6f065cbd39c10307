WITH counted AS (
    SELECT eval_set, count(*) AS n_candidates, CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_rows,
           CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n_multiplied,
           count(*) FILTER (copies IS NULL AND p.product_id IS NULL) AS lost_unknown_product,
           count(*) FILTER (copies IS NULL AND p.product_id IS NOT NULL AND (aisle_id IS NULL OR department_id IS NULL))
               AS lost_no_category,
           count(*) FILTER (copies IS NULL AND aisle_id IS NOT NULL AND department_id IS NOT NULL) AS lost_other
    FROM ({_candidates}) c
    LEFT JOIN (SELECT order_id, product_id, count(*) AS copies FROM ({feature_matrix_b}) GROUP BY ALL)
        USING (order_id, product_id)
    LEFT JOIN products p ON p.product_id = c.product_id
    GROUP BY eval_set
)
SELECT *, n_multiplied + lost_unknown_product + lost_no_category + lost_other = 0 AS ok FROM counted
