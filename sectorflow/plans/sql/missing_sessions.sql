-- uses: feed_lines
WITH days AS (
    SELECT feed, latest - CAST(back AS INT) AS trade_date
    FROM (SELECT max(trade_date) AS latest FROM feed_lines), range(150) steps (back),
        (VALUES ('stocks'), ('indices')) feeds (feed)
    WHERE latest IS NOT NULL
), counted AS (
    SELECT feed, trade_date AS calendar_date, count(file_name) AS lines
    FROM days LEFT JOIN feed_lines USING (feed, trade_date) GROUP BY ALL
)
SELECT *,
    CASE WHEN isodow(calendar_date) > 5 OR EXISTS (FROM market_holidays WHERE holiday_date = calendar_date)
        THEN if(lines > 0, 'unexpected', 'closed') ELSE if(lines > 0, 'present', 'missing') END AS status
FROM counted
