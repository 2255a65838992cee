-- uses: stock_days
SELECT stock_id, min(trade_date) OVER (PARTITION BY stock_id) AS first_session, trade_date AS last_session,
    line_id, stock_name, market, sector, price, market_cap, cap_band
FROM stock_days
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_id)
