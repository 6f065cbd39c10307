WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY level, product_id) AS sold
    FROM prior_lines JOIN ({_categories}) USING (product_id) LEFT JOIN basket_orders USING (order_id)
), names(level, category_id, category_name) AS (
    SELECT 'aisle', aisle_id, aisle FROM aisles UNION ALL SELECT 'department', department_id, department
    FROM departments
)
SELECT level, category_id, category_name, count(*) AS n_lines, CAST(sum(reordered) AS BIGINT) AS n_reorders,
       avg(reordered) AS reorder_rate, count(DISTINCT product_id) AS n_products, count(DISTINCT user_id) AS n_buyers,
       first(product_id ORDER BY sold DESC, product_id) AS top_product_id
FROM lines LEFT JOIN names USING (level, category_id)
GROUP BY level, category_id, category_name
