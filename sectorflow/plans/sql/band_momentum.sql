-- uses: stock_rows, sessions
WITH daily AS (
    SELECT trade_date, sector, cap_band, sum(turnover) AS turnover FROM stock_rows WHERE is_current GROUP BY ALL
), history AS (
    SELECT daily.*, list_reverse(list(turnover) OVER horizon) AS recent
    FROM daily JOIN sessions USING (trade_date)
    WINDOW horizon AS (PARTITION BY sector, cap_band ORDER BY session_no RANGE 19 PRECEDING)
)
SELECT * EXCLUDE (recent),
    list_avg(recent[:3]) AS ma_3, list_avg(recent[:5]) AS ma_5,
    list_avg(recent[:10]) AS ma_10, list_avg(recent) AS ma_20,
    round_even(ma_5 / nullif(ma_20, 0) * 1000, 0) / 1000 AS ratio_5_20,
    round_even(ma_3 / nullif(ma_10, 0) * 1000, 0) / 1000 AS ratio_3_10
FROM history
