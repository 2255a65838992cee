-- uses: book_statuses, daily_loaded_logs
WITH corrected AS (
    SELECT * FROM daily_loaded_logs
    QUALIFY NOT is_keyed OR row_no = max(row_no) OVER (PARTITION BY product, book_id, trade_date, sector, cap_band)
), remaining AS (
    SELECT book_id,
        count(*) FILTER (product = 'sector') AS sector_left, count(*) FILTER (product = 'momentum') AS momentum_left
    FROM book_statuses LEFT JOIN corrected USING (book_id) GROUP BY book_id
)
SELECT book_id, status AS status_before,
    sector_lines - sector_left AS sector_removed, momentum_lines - momentum_left AS momentum_removed,
    sector_left AS sector_lines, momentum_left AS momentum_lines,
    coalesce(ranking_values, 0) AS ranking_values, coalesce(flow_values, 0) AS flow_values,
    trade_date AS digest_date, message
FROM book_statuses JOIN remaining USING (book_id)
LEFT JOIN $over(corrected, grid_facts) USING (book_id)
LEFT JOIN $over(corrected, digest_messages) USING (book_id)
