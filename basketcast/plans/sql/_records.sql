SELECT r.file_name, r.line_no, string_split(h.line, ',') AS names, string_split(r.line, ',') AS fields
FROM csv_rows r JOIN csv_rows h ON h.file_name = r.file_name AND h.line_no = 1
WHERE r.line_no > 1 AND r.line != '' AND len(names) = len(fields)
