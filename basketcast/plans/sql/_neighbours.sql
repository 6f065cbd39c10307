FROM (
    SELECT order_id, product_id AS center_id, unnest([before, after]) AS context_id
    FROM (
        SELECT *, lag(product_id) OVER cart AS before, lead(product_id) OVER cart AS after
        FROM ({_purchases})
        WINDOW cart AS (PARTITION BY order_id ORDER BY add_to_cart_order, product_id)
    )
)
WHERE context_id IS NOT NULL
