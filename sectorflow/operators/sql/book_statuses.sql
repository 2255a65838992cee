-- uses: all_books, daily_loaded_logs
WITH contested AS (
    SELECT product, book_id FROM daily_loaded_logs WHERE is_keyed AND (product = 'momentum' OR cap_band = '全体')
    GROUP BY product, book_id, trade_date, sector HAVING count(*) > 1
)
SELECT book_id,
    CASE WHEN book_id IN (SELECT book_id FROM contested WHERE product = 'sector') THEN 'ranking_refused'
        WHEN book_id IN (SELECT book_id FROM contested) THEN 'flow_refused' ELSE 'ok' END AS status,
    count(*) FILTER (product = 'sector') AS sector_lines, count(*) FILTER (product = 'momentum') AS momentum_lines
FROM all_books LEFT JOIN daily_loaded_logs USING (book_id) GROUP BY book_id
