-- uses: stock_rows
SELECT sector, count(*) AS quote_rows, count(DISTINCT stock_id) AS stocks, count(DISTINCT trade_date) AS sessions,
    min(trade_date) AS first_session, max(trade_date) AS last_session, sum(turnover) AS turnover
FROM stock_rows ANTI JOIN sector_names USING (sector)
GROUP BY sector
