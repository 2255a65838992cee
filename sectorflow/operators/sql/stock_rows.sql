-- uses: stock_lines
SELECT *,
    coalesce(row_date = trade_date, false) AS is_current,
    coalesce(price_change > 0, false) AS advancing,
    CASE WHEN market_cap < 10000 THEN 'small' WHEN market_cap < 100000 THEN 'mid'
        WHEN market_cap < 1000000 THEN 'large' ELSE 'mega' END AS cap_band
FROM (
    SELECT line_id, trade_date, stock_id, stock_name, market,
        coalesce(n.sector, q.sector) AS sector,
        $compact_date(q.row_date) AS row_date,
        $grouped(q.price) AS price,
        $number(q.price_change) AS price_change,
        $number(q.change_pct) AS change_pct,
        coalesce($grouped(q.volume), 0) AS volume,
        coalesce($grouped(q.turnover), 0) AS turnover,
        coalesce($number(q.turnover), 0) AS turnover_plain,
        CASE WHEN q.market_cap = '-' THEN 0 ELSE $grouped(q.market_cap) END AS market_cap
    FROM stock_lines q LEFT JOIN sector_names n ON n.raw_sector = q.sector
    WHERE trade_date IS NOT NULL AND q.sector NOT IN ('', '株価指数')
)
