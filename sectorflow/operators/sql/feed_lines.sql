-- uses: stock_lines, index_lines
SELECT 'stocks' AS feed, file_name, trade_date, landed_at FROM stock_lines
UNION ALL
SELECT 'indices', file_name, trade_date, landed_at FROM index_lines
