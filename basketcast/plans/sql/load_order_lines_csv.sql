WITH bound AS (
    SELECT file_name, line_no,
           [fields[list_position(names, name)] FOR name IN ['order_id', 'product_id', 'add_to_cart_order', 'reordered']
            IF len([other FOR other IN names IF other = name]) = 1] AS v
    FROM ({_records})
    WHERE starts_with(file_name, 'lines/')
)
SELECT file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS order_id, TRY_CAST(v[2] AS BIGINT) AS product_id,
       TRY_CAST(v[3] AS INT) AS add_to_cart_order, TRY_CAST(v[4] AS INT) AS reordered
FROM bound
WHERE regexp_full_match(array_to_string(v, ','), '[0-9]{1,18},[0-9]{1,18},[0-9]{1,9},[01]')
