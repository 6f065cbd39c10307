WITH lines AS (
    SELECT source, order_id, product_id, add_to_cart_order, count(*) AS copies
    FROM (SELECT 'prior' AS source, * FROM prior_lines UNION ALL SELECT 'train', * FROM train_lines)
    GROUP BY ALL
), flagged AS (
    SELECT source, order_id, product_id, copies,
           order_id NOT IN (SELECT order_id FROM basket_orders) AS unknown_order,
           EXISTS (FROM basket_orders o WHERE o.order_id = l.order_id AND o.eval_set != l.source) AS wrong_set,
           product_id NOT IN (SELECT product_id FROM products) AS unknown_product,
           EXISTS (FROM lines m WHERE m.source = l.source AND m.order_id = l.order_id
                   AND m.add_to_cart_order = l.add_to_cart_order AND m.product_id != l.product_id) AS shared_position,
           add_to_cart_order > 1 AND NOT EXISTS (FROM lines m WHERE m.source = l.source AND m.order_id = l.order_id
                   AND m.add_to_cart_order = l.add_to_cart_order - 1) AS position_gap
    FROM lines l
)
FROM flagged WHERE copies > 1 OR unknown_order OR wrong_set OR unknown_product OR shared_position OR position_gap
