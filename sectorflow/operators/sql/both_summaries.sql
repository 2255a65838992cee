-- uses: sector_summary, momentum_summary
SELECT s.*, m.turnover AS day_turnover, ma_3, ma_5, ma_10, ma_20, ratio_5_20, ratio_3_10
FROM sector_summary s LEFT JOIN momentum_summary m USING (trade_date, sector)
