-- uses: feed_lines, sessions
SELECT feed, file_name, count(*) - count(*) FILTER (age > 30) AS kept_lines,
    count(*) FILTER (age > 30) AS expired_lines
FROM (
    SELECT *, (SELECT max(trade_date) FROM sessions) - coalesce(trade_date, CAST(landed_at AS DATE)) AS age
    FROM feed_lines
)
GROUP BY ALL
