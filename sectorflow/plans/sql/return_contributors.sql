-- uses: stock_days
WITH weighted AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY trade_date, sector) AS weight,
        if(change_pct > 0, 'top', 'bottom') AS side
    FROM stock_days WHERE market_cap > 0
)
SELECT trade_date, sector, side, CAST(row_number() OVER board AS INT) AS place,
    stock_id, weight, change_pct, weight * change_pct AS contribution
FROM weighted WHERE change_pct != 0
WINDOW board AS (PARTITION BY trade_date, sector, side ORDER BY abs(market_cap * change_pct) DESC, stock_id)
QUALIFY place <= 5
