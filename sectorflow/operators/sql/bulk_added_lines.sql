-- uses: export_lines, log_lines
SELECT * FROM export_lines ANTI JOIN log_lines USING (product, book_id, trade_date, sector)
WHERE is_keyed AND ends_with(file_name, '.csv')
QUALIFY file_name = min(file_name) OVER (PARTITION BY product, book_id, trade_date, sector)
