-- uses: stock_rows
SELECT line_id, trade_date, stock_id, row_date, is_current, sector, market_cap, cap_band, advancing,
    change_pct, turnover, turnover_plain
FROM stock_rows
