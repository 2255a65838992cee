-- uses: momentum_summary, sessions
WITH ratios AS (
    SELECT sector, session_no, ratio_5_20 AS ratio
    FROM momentum_summary JOIN sessions USING (trade_date) SEMI JOIN sector_names USING (sector)
    WHERE ratio_5_20 IS NOT NULL
)
SELECT a.sector AS leader, b.sector AS follower, CAST(b.session_no - a.session_no AS INT) AS lag_sessions,
    count(*) AS pairs,
    CASE WHEN min(a.ratio) < max(a.ratio) AND min(b.ratio) < max(b.ratio) THEN corr(a.ratio, b.ratio) END
        AS correlation
FROM ratios a JOIN ratios b ON b.session_no BETWEEN a.session_no AND a.session_no + 5 AND a.sector != b.sector
GROUP BY ALL
