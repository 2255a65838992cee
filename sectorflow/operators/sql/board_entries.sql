-- uses: board_candidates
SELECT book_id, trade_date, metric, side,
    CAST(row_number() OVER board AS INT) AS place, sector, metric_value,
    advancers, advancers + decliners AS total, advancers / nullif(advancers + decliners, 0) AS advance_ratio
FROM board_candidates
WINDOW board AS (PARTITION BY book_id, trade_date, metric, side ORDER BY score DESC NULLS LAST, sector, line_id)
QUALIFY place <= 5 AND bool_or(metric = 'return_pct') OVER (PARTITION BY book_id, trade_date)
