-- uses: momentum_summary
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sector ORDER BY trade_date DESC) AS age FROM momentum_summary
), inflow AS (
    SELECT *, age + row_number() OVER (PARTITION BY sector ORDER BY trade_date) AS run
    FROM numbered WHERE ratio_5_20 > 1 AND ratio_3_10 > 1
)
SELECT sector, min(trade_date) AS onset_date, max(trade_date) AS last_date, CAST(count(*) AS INT) AS sessions,
    sum(turnover) AS turnover, max(ratio_5_20) AS peak_ratio,
    first(trade_date ORDER BY ratio_5_20 DESC, trade_date) AS peak_date, min(age) = 1 AS is_open
FROM inflow GROUP BY sector, run
