-- uses: sector_summary, stream_momentum, paired_sessions
SELECT trade_date, metric, side, CAST(row_number() OVER board AS INT) AS place, sector, metric_value
FROM (
    SELECT trade_date, 'return_pct' AS metric, sector, return_pct AS metric_value
    FROM sector_summary WHERE cap_band = 'all'
    UNION ALL
    SELECT trade_date, 'ratio_5_20', sector, ratio_5_20 FROM stream_momentum
) SEMI JOIN paired_sessions USING (trade_date), (VALUES ('top', -1), ('bottom', 1)) sides (side, sign)
WINDOW board AS (PARTITION BY trade_date, metric, side ORDER BY sign * metric_value NULLS LAST, sector)
QUALIFY place <= 5
