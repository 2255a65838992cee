-- uses: stock_days, sessions
WITH moves AS (
    SELECT stock_id, trade_date, price, price / lag(price) OVER own AS move,
        (price - coalesce(price_change, 0)) / lag(price) OVER own AS quotient,
        CASE WHEN lag(session_no) OVER own = session_no - 1 AND price_change IS NOT NULL
            THEN 1.25 ELSE 1.75 END AS needed
    FROM stock_days JOIN sessions USING (trade_date) WHERE price > 0
    WINDOW own AS (PARTITION BY stock_id ORDER BY trade_date)
), splits AS (
    SELECT stock_id, trade_date, quotient AS factor FROM moves
    WHERE CASE WHEN quotient >= needed OR (quotient > 0 AND quotient <= 1 / needed)
        THEN 2 * abs(ln(move / quotient)) < abs(ln(quotient)) END
)
SELECT d.stock_id, d.trade_date, price, max(factor) FILTER (s.trade_date = d.trade_date) AS split_factor,
    price * coalesce(product(factor) FILTER (s.trade_date > d.trade_date), 1) AS adjusted_price,
    split_factor IS NULL AND (greatest(quotient, move) >= 1.25 OR least(quotient, move) <= 0.8) IS TRUE AS is_doubtful
FROM moves d LEFT JOIN splits s USING (stock_id)
GROUP BY d.stock_id, d.trade_date, price, quotient, move
