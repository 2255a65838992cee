-- uses: board_candidates, board_entries
WITH ranked AS (
    SELECT e.*, past.score,
        row_number() OVER (entry ORDER BY past.trade_date DESC, past.line_id) AS age,
        rank() OVER (entry ORDER BY past.score DESC NULLS LAST) AS own_rank
    FROM board_entries e JOIN board_candidates past USING (book_id, metric, side, sector)
    WHERE past.trade_date <= e.trade_date
    WINDOW entry AS (PARTITION BY book_id, e.trade_date, metric, side, place)
)
SELECT book_id, trade_date, metric, side, place, sector, metric_value,
    CAST(coalesce(min(age) FILTER (score IS NULL OR own_rank > 5) - 1, count(*)) AS INT) AS streak,
    advancers, total, advance_ratio
FROM ranked GROUP BY ALL
