-- uses: daily_loaded_logs
SELECT book_id, row_no, source_file, trade_date, sector,
    turnover, ma_3, ma_5, ma_10, ma_20, ratio_5_20, ratio_3_10
FROM daily_loaded_logs WHERE product = 'momentum'
