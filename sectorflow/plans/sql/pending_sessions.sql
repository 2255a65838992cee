-- uses: paired_sessions
SELECT trade_date FROM paired_sessions
WHERE strftime(trade_date, '%Y%m%d_sector_summary.csv') NOT IN (SELECT file_name FROM output_listing)
    OR strftime(trade_date, '%Y%m%d_momentum_summary.csv') NOT IN (SELECT file_name FROM output_listing)
