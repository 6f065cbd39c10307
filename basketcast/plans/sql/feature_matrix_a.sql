FROM ({labelled_pairs})
JOIN ({user_cohorts}) USING (user_id)
LEFT JOIN ({product_features}) USING (product_id)
LEFT JOIN ({user_features}) USING (user_id)
LEFT JOIN ({pair_features}) USING (user_product_id, user_id, product_id)
LEFT JOIN ({order_features}) USING (order_id)
