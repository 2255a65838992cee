-- uses: stock_days, sessions
WITH days AS (
    SELECT stock_id, trade_date, sector, turnover, landing_no FROM stock_days JOIN sessions USING (trade_date)
), histories AS (
    SELECT d.stock_id, d.trade_date, d.sector, d.turnover,
        list_sum(arg_max(p.turnover, p.trade_date, 20)) AS total
    FROM days d JOIN days p ON p.stock_id = d.stock_id AND p.trade_date < d.trade_date AND p.landing_no < d.landing_no
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT * EXCLUDE (total), total / 20 AS usual_turnover, turnover / usual_turnover AS surge
FROM histories WHERE total > 0 AND 20 * turnover >= 3 * total
