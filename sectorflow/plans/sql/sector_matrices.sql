-- uses: both_summaries, sessions, official_sectors
WITH matrix AS (
    SELECT sector, sector_ord, trade_date, return_pct, ratio_5_20, ratio_3_10,
        CASE WHEN return_pct IS NOT NULL
            THEN rank() OVER (PARTITION BY trade_date ORDER BY return_pct DESC NULLS LAST) END AS official_rank
    FROM sessions CROSS JOIN official_sectors
        LEFT JOIN (FROM both_summaries WHERE cap_band = 'all') USING (trade_date, sector)
    WHERE recency <= 120
)
SELECT unnest(['return_pct', 'return_rank', 'ratio_5_20', 'ratio_3_10']) AS metric, sector, sector_ord, trade_date,
    unnest([return_pct, official_rank, ratio_5_20, ratio_3_10]) AS cell_value
FROM matrix
