SELECT product_id, 'aisle' AS level, aisle_id AS category_id FROM products WHERE aisle_id IS NOT NULL
UNION ALL
SELECT product_id, 'department', department_id FROM products WHERE department_id IS NOT NULL
