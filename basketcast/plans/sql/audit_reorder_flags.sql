SELECT DISTINCT source, order_id, product_id, user_id, order_number, reordered, first_order_number
FROM (SELECT 'prior' AS source, * FROM prior_lines UNION ALL SELECT 'train', * FROM train_lines)
JOIN basket_orders USING (order_id)
LEFT JOIN (SELECT user_id, product_id, min(order_number) AS first_order_number FROM ({_purchases}) GROUP BY ALL)
    USING (user_id, product_id)
WHERE reordered != CASE WHEN first_order_number < order_number THEN 1 ELSE 0 END
