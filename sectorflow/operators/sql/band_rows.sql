-- uses: stock_rows
SELECT trade_date, sector, cap_band,
    count(*) FILTER (advancing) AS advancers,
    count(*) FILTER (NOT advancing) AS decliners,
    round_even(coalesce(sum(change_pct * market_cap), 0) / greatest(sum(market_cap), 1) * 1000, 0) / 1000
        AS return_pct,
    CAST(trunc(sum(turnover_plain)) AS BIGINT) AS turnover
FROM stock_rows
GROUP BY ALL
