-- uses: bulk_loaded_logs
SELECT book_id, row_no, source_file, trade_date, sector,
    cap_band, advancers, decliners, return_pct, turnover, return_rank
FROM bulk_loaded_logs WHERE product = 'sector'
