-- uses: board_candidates
WITH returns AS (
    SELECT *, dense_rank() OVER (PARTITION BY book_id ORDER BY trade_date) AS date_no,
        max(trade_date) OVER (PARTITION BY book_id) AS latest
    FROM board_candidates
    WHERE metric = 'return_pct' AND score IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY book_id, trade_date, sector)
), listed AS (
    SELECT * FROM returns
    QUALIFY row_number() OVER (PARTITION BY book_id, trade_date, side ORDER BY score DESC, sector) <= 5
)
SELECT book_id, side, sector, min(trade_date) AS first_date, max(trade_date) AS last_date,
    CAST(count(*) AS INT) AS run_length, bool_or(trade_date = latest) AS is_open
FROM (SELECT *, date_no - row_number() OVER (PARTITION BY book_id, side, sector ORDER BY date_no) AS run FROM listed)
GROUP BY book_id, side, sector, run
