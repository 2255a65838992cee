-- uses: stream_momentum, momentum_summary, sessions
SELECT trade_date, sector, l.ratio_5_20 AS logged_5_20, r.ratio_5_20 AS restated_5_20,
    l.ratio_3_10 AS logged_3_10, r.ratio_3_10 AS restated_3_10,
    (SELECT CAST(count(*) AS INT) FROM sessions p
        WHERE p.session_no BETWEEN s.session_no - 19 AND s.session_no AND p.landing_no > s.landing_no) AS late_sessions
FROM stream_momentum l JOIN momentum_summary r USING (trade_date, sector) JOIN sessions s USING (trade_date)
WHERE l.ratio_5_20 IS DISTINCT FROM r.ratio_5_20 OR l.ratio_3_10 IS DISTINCT FROM r.ratio_3_10
