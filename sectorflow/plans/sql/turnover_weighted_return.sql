-- uses: band_rows
SELECT trade_date, sector, CAST(count(*) AS INT) AS bands, CAST(sum(turnover) AS BIGINT) AS turnover,
    sum(return_pct * turnover) / greatest(sum(turnover), 1) AS weighted_return
FROM band_rows GROUP BY trade_date, sector
