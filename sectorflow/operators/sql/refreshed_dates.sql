-- uses: log_lines
SELECT * FROM (SELECT DISTINCT product, book_id, trade_date FROM log_lines WHERE trade_date IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY product, book_id ORDER BY trade_date DESC) <= 20
