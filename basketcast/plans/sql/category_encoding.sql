WITH encoded AS (
    FROM ({labelled_candidates}) LEFT JOIN products USING (product_id)
), fitting AS (
    FROM encoded WHERE eval_set = 'train'
), aisle_codes AS (
    SELECT aisle_id, row_number() OVER (ORDER BY count(*) DESC, aisle_id) - 1 AS code
    FROM fitting WHERE aisle_id IS NOT NULL GROUP BY aisle_id
), department_codes AS (
    SELECT department_id, row_number() OVER (ORDER BY count(*) DESC, department_id) - 1 AS code
    FROM fitting WHERE department_id IS NOT NULL GROUP BY department_id
)
SELECT order_id, product_id, eval_set,
       (coalesce(s, 0) + 20 * (SELECT coalesce(avg(label), 0) FROM fitting)) / (coalesce(n, 0) + 20) AS product_rate,
       CAST(coalesce(a.code, -1) AS INT) AS aisle_code, CAST(coalesce(d.code, -1) AS INT) AS department_code
FROM encoded
LEFT JOIN (SELECT product_id, count(*) AS n, sum(label) AS s FROM fitting GROUP BY product_id) USING (product_id)
LEFT JOIN aisle_codes a USING (aisle_id)
LEFT JOIN department_codes d USING (department_id)
