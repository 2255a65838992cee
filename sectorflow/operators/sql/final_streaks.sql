-- uses: board_candidates
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY book_id, metric, side, sector ORDER BY trade_date DESC, line_id) AS age,
        rank() OVER (PARTITION BY book_id, metric, side, sector ORDER BY score DESC NULLS LAST) AS own_rank
    FROM board_candidates
)
SELECT book_id, metric, side, sector, max(trade_date) AS last_date,
    CAST(coalesce(min(age) FILTER (score IS NULL OR own_rank > 5) - 1, count(*)) AS INT) AS streak
FROM ranked GROUP BY ALL
