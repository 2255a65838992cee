-- uses: stock_lines
SELECT file_name, trade_date AS file_date, count(*) AS lines,
    count(*) FILTER (sector = '株価指数') AS pseudo_lines,
    count(*) FILTER (coalesce(sector, '') = '') AS blank_sectors,
    count(*) FILTER ($compact_date(row_date) IS NULL) AS bad_dates,
    count(*) FILTER ($compact_date(row_date) != trade_date) AS stale_dates,
    count(*) FILTER ($grouped(market_cap) IS NULL AND market_cap IS DISTINCT FROM '-') AS missing_caps,
    count(*) FILTER ($number(change_pct) IS NULL) AS missing_pcts,
    count(*) FILTER ($grouped(turnover) IS NOT NULL AND $number(turnover) IS NULL) AS comma_turnovers,
    count(stock_id) - count(DISTINCT stock_id) AS repeated_ids,
    CAST(CAST(max(landed_at) AS DATE) - trade_date AS INT) AS days_late
FROM stock_lines GROUP BY file_name, trade_date
