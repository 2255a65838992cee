-- uses: stock_lines, sessions
WITH lines AS (
    SELECT trade_date, session_no, $compact_date(row_date) AS day,
        dense_rank() OVER (ORDER BY stock_id, stock_name, market, sector, row_date, price, price_change,
            change_pct, volume, turnover, market_cap) AS content
    FROM stock_lines JOIN sessions USING (trade_date)
), snapshots AS (
    SELECT trade_date, count(*) AS lines, list(content ORDER BY content) AS contents,
        count(*) FILTER (is_carried) AS carried_lines
    FROM (
        SELECT *, EXISTS (FROM lines p WHERE p.session_no = l.session_no - 1 AND p.content = l.content) AS is_carried
        FROM lines l
    )
    GROUP BY trade_date
), commonest AS (
    SELECT trade_date, day AS content_date FROM lines WHERE day IS NOT NULL GROUP BY trade_date, day
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY count(*) DESC, day DESC) = 1
)
SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS previous_session, lines, carried_lines,
    contents IS NOT DISTINCT FROM lag(contents) OVER (ORDER BY trade_date) AS is_copy, content_date
FROM snapshots LEFT JOIN commonest USING (trade_date)
