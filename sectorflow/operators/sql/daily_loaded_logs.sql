-- uses: export_lines, log_lines
WITH newest AS (
    SELECT * FROM export_lines QUALIFY file_name = max(file_name) OVER (PARTITION BY product, book_id)
), added AS (
    SELECT * FROM newest ANTI JOIN log_lines USING (product, book_id, trade_date, sector) WHERE is_keyed
)
SELECT *, file_name AS source_file,
    row_number() OVER (PARTITION BY product, book_id ORDER BY file_name NULLS LAST, line_id) AS row_no
FROM (SELECT * FROM added UNION ALL BY NAME SELECT * FROM log_lines)
QUALIFY row_no <= 19800
