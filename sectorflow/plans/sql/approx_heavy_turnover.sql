-- uses: stock_rows
SELECT month_start, sector, stock_id,
    sum(sum(turnover)) OVER (PARTITION BY month_start, sector) AS sector_turnover,
    sum(turnover) AS estimated_turnover
FROM (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month_start FROM stock_rows)
WHERE is_current AND stock_id IS NOT NULL AND turnover > 0
GROUP BY month_start, sector, stock_id
QUALIFY 100 * estimated_turnover >= sector_turnover
