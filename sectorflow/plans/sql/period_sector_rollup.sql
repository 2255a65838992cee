-- uses: stock_days, index_returns
WITH kinds (period_kind) AS (
    VALUES ('week'), ('month')
), traded AS (
    SELECT period_kind, CAST(date_trunc(period_kind, trade_date) AS DATE) AS period_start, sector,
        count(DISTINCT trade_date) AS sessions, count(DISTINCT stock_id) AS stocks, sum(turnover) AS turnover
    FROM stock_days, kinds GROUP BY ALL
), compounded AS (
    SELECT period_kind, CAST(date_trunc(period_kind, trade_date) AS DATE) AS period_start, sector,
        100 * (product(1 + index_return / 100) - 1) AS index_return
    FROM index_returns, kinds WHERE is_fresh GROUP BY ALL
)
SELECT traded.*, rank() OVER (PARTITION BY period_kind, period_start ORDER BY turnover DESC) AS turnover_rank,
    index_return
FROM traded LEFT JOIN compounded USING (period_kind, period_start, sector)
