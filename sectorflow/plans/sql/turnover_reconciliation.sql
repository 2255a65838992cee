-- uses: stock_rows
SELECT trade_date, sector, sum(turnover_plain) AS plain_turnover,
    coalesce(sum(turnover) FILTER (turnover_plain = 0), 0) AS comma_turnover,
    coalesce(sum(turnover) FILTER (NOT is_current), 0) AS stale_turnover,
    coalesce(sum(turnover) FILTER (is_current), 0) AS current_turnover
FROM stock_rows GROUP BY ALL
