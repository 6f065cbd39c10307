SELECT DISTINCT user_id, product_id FROM ({_purchases}) WHERE eval_set = 'prior'
