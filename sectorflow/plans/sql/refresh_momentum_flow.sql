-- uses: refreshed_dates, mapped_log_lines, published_cells, official_sectors
WITH dates AS (
    SELECT * FROM refreshed_dates WHERE product = 'momentum'
), ratios AS (
    SELECT * FROM (SELECT *, $scrubbed(ratio_5_20) AS slow, $scrubbed(ratio_3_10) AS fast FROM mapped_log_lines)
    WHERE slow IS NOT NULL AND fast IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY book_id, trade_date, sector)
)
SELECT book_id, metric, sector, trade_date,
    CASE metric WHEN 'ratio_5_20' THEN slow ELSE fast END AS cell_value, true AS refreshed
FROM dates CROSS JOIN official_sectors CROSS JOIN (VALUES ('ratio_5_20'), ('ratio_3_10')) metrics (metric)
    LEFT JOIN ratios USING (book_id, trade_date, sector)
UNION ALL
SELECT * FROM published_cells ANTI JOIN dates USING (book_id, trade_date)
WHERE metric IN ('ratio_5_20', 'ratio_3_10')
