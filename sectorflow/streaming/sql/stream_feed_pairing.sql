-- uses: feed_lines
SELECT *, CASE WHEN stock_lines = 0 THEN 'no_stocks' WHEN index_lines = 0 THEN 'no_index' ELSE 'ready' END AS status,
    date_diff('microsecond', stock_landed, index_landed) // 1000000 AS wait_seconds
FROM (
    SELECT trade_date,
        count(*) FILTER (feed = 'stocks') AS stock_lines, count(*) FILTER (feed = 'indices') AS index_lines,
        max(landed_at) FILTER (feed = 'stocks') AS stock_landed,
        max(landed_at) FILTER (feed = 'indices') AS index_landed
    FROM feed_lines WHERE trade_date IS NOT NULL GROUP BY trade_date
)
