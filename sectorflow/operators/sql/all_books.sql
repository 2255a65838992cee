-- uses: log_lines, export_lines
SELECT book_id FROM log_lines UNION SELECT book_id FROM export_lines
