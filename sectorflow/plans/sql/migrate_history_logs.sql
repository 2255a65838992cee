-- uses: mapped_log_lines
WITH winners AS (
    SELECT *, count(*) OVER entry AS lines
    FROM mapped_log_lines
    WHERE is_keyed AND (product = 'momentum' OR cap_band = '全体')
    WINDOW entry AS (PARTITION BY product, book_id, trade_date, sector)
    QUALIFY line_id = max(line_id) OVER entry
)
SELECT book_id, trade_date, sector, coalesce(s.lines, 0) AS sector_lines, coalesce(m.lines, 0) AS momentum_lines,
    $grouped(s.advancers) AS advancers, $grouped(s.decliners) AS decliners,
    $grouped(s.return_pct) AS return_pct, $grouped(s.turnover) AS turnover,
    $grouped(s.advancers) / nullif($grouped(s.advancers) + $grouped(s.decliners), 0) AS advance_ratio,
    $number(m.ratio_5_20) AS ratio_5_20, $number(m.ratio_3_10) AS ratio_3_10
FROM (FROM winners WHERE product = 'sector') s
    FULL JOIN (FROM winners WHERE product = 'momentum') m USING (book_id, trade_date, sector)
