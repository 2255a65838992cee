-- uses: stock_days, sessions
WITH eves AS (
    SELECT trade_date, max(day) AS previous_date
    FROM (
        SELECT trade_date, trade_date - CAST(unnest(range(1, trade_date - first_session + 1)) AS INT) AS day
        FROM (SELECT trade_date, min(trade_date) OVER () AS first_session FROM sessions)
    ) ANTI JOIN market_holidays ON holiday_date = day
    WHERE isodow(day) <= 5
    GROUP BY trade_date
)
SELECT d.stock_id, d.trade_date, previous_date, p.price AS previous_price, d.price, d.price_change
FROM stock_days d LEFT JOIN eves USING (trade_date)
    LEFT JOIN stock_days p ON p.stock_id = d.stock_id AND p.trade_date = previous_date
