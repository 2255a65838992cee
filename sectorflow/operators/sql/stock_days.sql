-- uses: stock_rows
SELECT * FROM stock_rows
WHERE is_current AND stock_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY stock_id, trade_date)
