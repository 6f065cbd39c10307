SELECT level, user_id, category_id, count(DISTINCT product_id) AS n_products,
       CAST(sum(reordered) AS BIGINT) AS n_reordered
FROM ({_purchases}) JOIN ({_categories}) USING (product_id)
GROUP BY level, user_id, category_id
