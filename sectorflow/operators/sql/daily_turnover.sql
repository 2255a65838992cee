-- uses: stock_rows
SELECT trade_date, sector, sum(turnover) AS turnover FROM stock_rows WHERE is_current GROUP BY ALL
