-- uses: sector_summary, momentum_summary, paired_sessions, official_sectors
WITH cells AS (
    SELECT * FROM (
        SELECT 'mean_band_return' AS metric, sector, trade_date, avg(return_pct) AS cell_value
        FROM sector_summary GROUP BY sector, trade_date
        UNION ALL
        SELECT 'ratio_5_20', sector, trade_date, CASE WHEN ratio_3_10 IS NOT NULL THEN ratio_5_20 END
        FROM momentum_summary
        UNION ALL
        SELECT 'ratio_3_10', sector, trade_date, CASE WHEN ratio_5_20 IS NOT NULL THEN ratio_3_10 END
        FROM momentum_summary
    ) SEMI JOIN paired_sessions USING (trade_date)
), dates AS (
    SELECT * FROM (SELECT DISTINCT metric, trade_date FROM cells)
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY trade_date DESC) <= 20
)
SELECT metric, sector, trade_date, cell_value
FROM dates CROSS JOIN official_sectors LEFT JOIN cells USING (metric, sector, trade_date)
