WITH split AS (
    SELECT file_name, line_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_rows
    WHERE starts_with(file_name, 'products/') AND line != ''
      AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), bound AS (
    SELECT r.file_name, r.line_no,
           [r.fields[list_position(h.fields, name)]
               FOR name IN ['product_id', 'aisle_id', 'department_id', 'product_name']
            IF len([other FOR other IN h.fields IF other = name]) = 1] AS v
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.line_no = 1
    WHERE r.line_no > 1 AND len(r.fields) = len(h.fields)
), typed AS (
    SELECT file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS product_id, nullif(v[4], '') AS product_name,
           TRY_CAST(v[2] AS BIGINT) AS aisle_id, TRY_CAST(v[3] AS BIGINT) AS department_id
    FROM bound
    WHERE len(v) = 4 AND regexp_full_match(v[1], '[0-9]{1,18}')
      AND regexp_full_match(v[2], '[0-9]{0,18}') AND regexp_full_match(v[3], '[0-9]{0,18}')
)
SELECT typed.*, aisle, department
FROM typed LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
