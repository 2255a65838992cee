-- uses: board_entries, final_streaks
SELECT book_id, trade_date, metric, side, place, sector, metric_value, streak, advancers, total, advance_ratio
FROM board_entries JOIN final_streaks USING (book_id, metric, side, sector)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY book_id)
