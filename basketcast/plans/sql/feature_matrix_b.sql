WITH per_category AS ({user_category_products}), joined AS (
    SELECT c.*, p.aisle_id, p.department_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
           h.* EXCLUDE (user_id, product_id), s.* EXCLUDE (product_id), u.* EXCLUDE (user_id),
           coalesce(i.last, 9999) AS last, coalesce(i.prev1, 9999) AS prev1, coalesce(i.prev2, 9999) AS prev2,
           coalesce(i.median, 9999) AS median, coalesce(i.mean, 9999) AS mean,
           a.n_products AS aisle_products, a.n_reordered AS aisle_reordered,
           a.n_reordered / user_orders AS aisle_reordered_ratio,
           d.n_products AS dep_products, d.n_reordered AS dep_reordered,
           d.n_reordered / user_orders AS dep_reordered_ratio,
           v.embedding AS e
    FROM ({labelled_candidates}) c
    JOIN products p ON p.product_id = c.product_id
    JOIN basket_orders o ON o.order_id = c.order_id
    JOIN ({pair_history_stats}) h ON h.user_id = c.user_id AND h.product_id = c.product_id
    JOIN ({purchase_interval_stats}) i ON i.user_id = c.user_id AND i.product_id = c.product_id
    JOIN ({product_reorder_stats}) s ON s.product_id = c.product_id
    JOIN ({user_history_stats}) u ON u.user_id = c.user_id
    JOIN per_category a ON a.level = 'aisle' AND a.user_id = c.user_id AND a.category_id = p.aisle_id
    JOIN per_category d ON d.level = 'department' AND d.user_id = c.user_id AND d.category_id = p.department_id
    LEFT JOIN ({_usable_vectors}) v ON v.product_id = c.product_id
)
SELECT order_id, product_id, user_id, aisle_id, department_id, eval_set, label,
       user_product_reordered_ratio, reordered_sum, add_to_cart_order_inverted_mean, add_to_cart_order_relative_mean,
       reorder_prob, "last", prev1, prev2, "median", "mean", dep_reordered_ratio, aisle_reordered_ratio,
       aisle_products, aisle_reordered, dep_products, dep_reordered, prod_users_unq, prod_users_unq_reordered,
       order_number, prod_add_to_card_mean, days_since_prior_order, order_dow, order_hour_of_day, reorder_ration,
       user_orders, user_order_starts_at, user_mean_days_since_prior, user_average_basket, user_distinct_products,
       user_reorder_ratio, user_total_products, prod_orders, prod_reorders, up_order_rate, up_orders_since_last_order,
       up_order_rate_since_first_order, up_orders, up_first_order, up_last_order, up_mean_cart_position,
       days_since_prior_order_mean, order_dow_mean, order_hour_of_day_mean,
       e[1] AS emb_0, e[2] AS emb_1, e[3] AS emb_2, e[4] AS emb_3, e[5] AS emb_4, e[6] AS emb_5, e[7] AS emb_6,
       e[8] AS emb_7, e[9] AS emb_8, e[10] AS emb_9, e[11] AS emb_10, e[12] AS emb_11, e[13] AS emb_12,
       e[14] AS emb_13, e[15] AS emb_14, e[16] AS emb_15, e[17] AS emb_16, e[18] AS emb_17, e[19] AS emb_18,
       e[20] AS emb_19, e[21] AS emb_20, e[22] AS emb_21, e[23] AS emb_22, e[24] AS emb_23, e[25] AS emb_24,
       e[26] AS emb_25, e[27] AS emb_26, e[28] AS emb_27, e[29] AS emb_28, e[30] AS emb_29, e[31] AS emb_30,
       e[32] AS emb_31
FROM joined
