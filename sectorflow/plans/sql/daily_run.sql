-- uses: sector_summary, momentum_summary, paired_sessions
WITH due AS (
    SELECT trade_date FROM paired_sessions ANTI JOIN market_holidays ON holiday_date = trade_date
    WHERE isodow(trade_date) <= 5
), sector_sheet AS (
    SELECT * FROM sector_summary SEMI JOIN due USING (trade_date)
    ORDER BY trade_date DESC, cap_band = 'all', sector LIMIT 19800
), momentum_sheet AS (
    SELECT * FROM momentum_summary SEMI JOIN due USING (trade_date) ORDER BY trade_date DESC, sector LIMIT 19800
), scored AS (
    SELECT *, CASE side WHEN 'top' THEN metric_value ELSE -metric_value END AS score
    FROM (
        SELECT trade_date, 'return_pct' AS metric, sector, return_pct AS metric_value,
            advancers, advancers + decliners AS total
        FROM sector_sheet WHERE cap_band = 'all'
        UNION ALL
        SELECT trade_date, 'ratio_5_20', sector, ratio_5_20, NULL, NULL FROM momentum_sheet
    ), (VALUES ('top'), ('bottom')) sides (side)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY trade_date, metric, side ORDER BY score DESC NULLS LAST, sector) AS place,
        row_number() OVER (PARTITION BY metric, side, sector ORDER BY trade_date DESC) AS age,
        rank() OVER (PARTITION BY metric, side, sector ORDER BY score DESC NULLS LAST) AS own_rank
    FROM scored
), streaks AS (
    SELECT metric, side, sector,
        CAST(coalesce(min(age) FILTER (score IS NULL OR own_rank > 5) - 1, count(*)) AS INT) AS streak
    FROM ranked GROUP BY ALL
)
SELECT trade_date, metric, side, CAST(place AS INT) AS place, sector, metric_value, streak,
    advancers, total, advancers / total AS advance_ratio
FROM ranked JOIN streaks USING (metric, side, sector)
WHERE place <= 5 AND trade_date = (SELECT max(trade_date) FROM sector_sheet WHERE cap_band = 'all')
