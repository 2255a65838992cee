-- uses: stock_rows, index_returns
WITH own AS (
    SELECT trade_date, sector,
        coalesce(sum(change_pct * market_cap), 0) / greatest(sum(market_cap), 1) AS own_return
    FROM stock_rows GROUP BY ALL
)
SELECT own.*, index_return, own_return - index_return AS gap,
    avg(abs(own_return - index_return)) OVER (PARTITION BY sector ORDER BY trade_date ROWS 19 PRECEDING)
        AS mean_abs_gap
FROM own LEFT JOIN index_returns USING (trade_date, sector)
