-- uses: export_lines, bulk_added_lines, bulk_loaded_logs
WITH skipped AS (
    SELECT * FROM export_lines ANTI JOIN bulk_added_lines USING (product, line_id)
    WHERE is_keyed AND ends_with(file_name, '.csv')
), counterparts AS (
    SELECT * FROM bulk_loaded_logs
    QUALIFY row_no = max(row_no) OVER (PARTITION BY product, book_id, trade_date, sector, cap_band)
), cells AS (
    SELECT *, $grouped(cell) AS amount
    FROM (SELECT * FROM skipped UNION ALL BY NAME SELECT * FROM counterparts)
    UNPIVOT (cell FOR column_name IN (
        advancers, decliners, return_pct, turnover, return_rank, ma_3, ma_5, ma_10, ma_20, ratio_5_20, ratio_3_10
    ))
)
SELECT s.product, s.line_id, s.column_name, s.book_id, s.file_name, s.trade_date, s.sector, s.cap_band,
    s.amount AS offered_value, c.amount AS logged_value
FROM cells s LEFT JOIN (SELECT * FROM cells WHERE row_no IS NOT NULL) c
    ON c.product = s.product AND c.book_id = s.book_id AND c.trade_date = s.trade_date AND c.sector = s.sector
    AND c.cap_band IS NOT DISTINCT FROM s.cap_band AND c.column_name = s.column_name
WHERE s.row_no IS NULL AND s.amount IS NOT NULL AND s.amount IS DISTINCT FROM c.amount
