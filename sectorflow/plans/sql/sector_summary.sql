-- uses: band_rows, index_returns
WITH totals AS (
    SELECT trade_date, sector, 'all' AS cap_band,
        CAST(sum(advancers) AS BIGINT) AS advancers, CAST(sum(decliners) AS BIGINT) AS decliners,
        coalesce(any_value(index_return), 0) AS return_pct, CAST(sum(turnover) AS BIGINT) AS turnover
    FROM band_rows LEFT JOIN index_returns USING (trade_date, sector)
    GROUP BY trade_date, sector
), ranks AS (
    SELECT trade_date, sector, rank() OVER (PARTITION BY trade_date ORDER BY return_pct DESC) AS return_rank
    FROM totals
)
SELECT * FROM (SELECT * FROM band_rows UNION ALL SELECT * FROM totals) JOIN ranks USING (trade_date, sector)
