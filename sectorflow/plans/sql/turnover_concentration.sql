-- uses: stock_days
WITH ranked AS (
    SELECT trade_date, sector, stock_id, turnover AS own,
        sum(turnover) OVER (PARTITION BY trade_date, sector) AS total,
        row_number() OVER largest_first AS place, sum(turnover) OVER largest_first AS reached
    FROM stock_days WHERE turnover > 0
    WINDOW largest_first AS (PARTITION BY trade_date, sector ORDER BY turnover DESC, stock_id)
)
SELECT trade_date, sector, count(*) AS stocks, sum(own) AS turnover, arg_min(stock_id, place) AS top_stock_id,
    sum(own / total) FILTER (place <= 5) AS top_five_share, sum(pow(own / total, 2)) AS herfindahl,
    min(place) FILTER (reached >= total / 2) AS stocks_for_half, median(own) AS median_turnover
FROM ranked GROUP BY ALL
