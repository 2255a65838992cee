-- uses: log_lines
SELECT *, CASE side WHEN 'top' THEN metric_value ELSE -metric_value END AS score
FROM (
    SELECT book_id, trade_date, sector, line_id,
        CASE product WHEN 'sector' THEN 'return_pct' ELSE 'ratio_5_20' END AS metric,
        coalesce($grouped(return_pct), $number(ratio_5_20)) AS metric_value,
        CAST(trunc($grouped(l.advancers)) AS BIGINT) AS advancers,
        CAST(trunc($grouped(l.decliners)) AS BIGINT) AS decliners
    FROM log_lines l
    WHERE is_keyed AND (product = 'momentum' OR cap_band = '全体')
), (VALUES ('top'), ('bottom')) sides (side)
