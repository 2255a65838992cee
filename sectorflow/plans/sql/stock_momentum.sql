-- uses: stock_days, sessions
WITH history AS (
    SELECT stock_id, trade_date, sector, turnover,
        list_reverse(list(turnover) OVER (PARTITION BY stock_id ORDER BY session_no RANGE 19 PRECEDING)) AS recent
    FROM stock_days JOIN sessions USING (trade_date)
)
SELECT * EXCLUDE (recent),
    list_avg(recent[:3]) AS ma_3, list_avg(recent[:5]) AS ma_5,
    list_avg(recent[:10]) AS ma_10, list_avg(recent) AS ma_20,
    ma_5 / nullif(ma_20, 0) AS ratio_5_20, ma_3 / nullif(ma_10, 0) AS ratio_3_10
FROM history
