WITH bound AS (
    SELECT file_name, line_no,
           [fields[list_position(names, name)] FOR name IN
               ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow', 'order_hour_of_day',
               'days_since_prior_order']
            IF len([other FOR other IN names IF other = name]) = 1] AS v
    FROM ({_records})
    WHERE starts_with(file_name, 'orders/')
)
SELECT file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS order_id, TRY_CAST(v[2] AS BIGINT) AS user_id, v[3] AS eval_set,
       TRY_CAST(v[4] AS INT) AS order_number, TRY_CAST(v[5] AS INT) AS order_dow,
       TRY_CAST(v[6] AS INT) AS order_hour_of_day, TRY_CAST(v[7] AS DOUBLE) AS days_since_prior_order
FROM bound
WHERE regexp_full_match(
    array_to_string(v, ','), '([0-9]{1,18},){2}(prior|train|test),([0-9]{1,9},){3}([0-9]{1,9}(\.[0-9]{1,9})?)?'
)
