-- uses: refreshed_dates, mapped_log_lines, published_cells, official_sectors
WITH dates AS (SELECT * FROM refreshed_dates WHERE product = 'sector')
SELECT book_id, 'mean_band_return' AS metric, sector, trade_date,
    avg($scrubbed(return_pct)) AS cell_value, true AS refreshed
FROM dates CROSS JOIN official_sectors LEFT JOIN mapped_log_lines USING (product, book_id, trade_date, sector)
GROUP BY book_id, sector, trade_date
UNION ALL
SELECT * FROM published_cells ANTI JOIN dates USING (book_id, trade_date) WHERE metric = 'return_pct'
UNION ALL
SELECT * FROM published_cells WHERE metric = 'return_rank'
