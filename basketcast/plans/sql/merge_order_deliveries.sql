WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM ({load_orders_csv})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
), changed AS (
    FROM winners EXCEPT FROM basket_orders
)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM basket_orders) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM basket_orders ANTI JOIN changed USING (order_id)
