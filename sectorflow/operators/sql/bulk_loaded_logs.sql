-- uses: bulk_added_lines, log_lines
SELECT *, file_name AS source_file,
    row_number() OVER (PARTITION BY product, book_id ORDER BY file_name DESC NULLS LAST, line_id) AS row_no
FROM (SELECT * FROM bulk_added_lines UNION ALL BY NAME SELECT * FROM log_lines)
