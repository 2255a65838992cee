-- uses: stock_days
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month_start, sector, from_band, cap_band AS to_band,
    count(*) AS moves, count(DISTINCT stock_id) AS stocks, sum(turnover) AS turnover
FROM (
    SELECT *, lag(cap_band) OVER (PARTITION BY stock_id ORDER BY trade_date) AS from_band
    FROM stock_days WHERE market_cap > 0
)
WHERE from_band != cap_band GROUP BY ALL
