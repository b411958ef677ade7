-- Raw lines of both feeds (DuckDB).
SELECT 'csv' AS feed, file_name, line_no, value FROM csv_lines
UNION ALL SELECT 'json', file_name, line_no, value FROM json_lines
