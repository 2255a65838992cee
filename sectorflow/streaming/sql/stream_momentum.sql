-- uses: daily_turnover, sessions
WITH horizons AS (
    SELECT own.trade_date AS session, seen.trade_date
    FROM sessions own JOIN sessions seen ON seen.trade_date <= own.trade_date AND seen.landing_no <= own.landing_no
    QUALIFY row_number() OVER (PARTITION BY own.trade_date ORDER BY seen.trade_date DESC) <= 20
), history AS (
    SELECT session, sector, list(turnover ORDER BY trade_date DESC) AS recent
    FROM horizons JOIN daily_turnover USING (trade_date)
    GROUP BY session, sector
    HAVING max(trade_date) = session
)
SELECT session AS trade_date, sector, recent[1] AS turnover,
    list_avg(recent[:3]) AS ma_3, list_avg(recent[:5]) AS ma_5,
    list_avg(recent[:10]) AS ma_10, list_avg(recent) AS ma_20,
    round_even(ma_5 / nullif(ma_20, 0) * 1000, 0) / 1000 AS ratio_5_20,
    round_even(ma_3 / nullif(ma_10, 0) * 1000, 0) / 1000 AS ratio_3_10
FROM history
