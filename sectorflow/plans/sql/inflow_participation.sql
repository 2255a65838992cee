-- uses: stock_momentum
SELECT trade_date, sector, count(*) AS stocks, count(*) FILTER (shows_inflow) AS inflow_stocks,
    inflow_stocks / stocks AS stock_share,
    coalesce(sum(turnover) FILTER (shows_inflow), 0) / nullif(sum(turnover), 0) AS turnover_share
FROM (SELECT *, ratio_5_20 > 1.000001 AND ratio_3_10 > 1.000001 AS shows_inflow FROM stock_momentum)
GROUP BY trade_date, sector
