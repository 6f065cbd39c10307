SELECT order_id, count(*) AS n_lines,
       CASE WHEN CAST('0x' || md5('2017:' || order_id)[:8] AS BIGINT) % 100 < 10 THEN 'valid' ELSE 'train' END AS cohort
FROM ({_purchases})
GROUP BY order_id
