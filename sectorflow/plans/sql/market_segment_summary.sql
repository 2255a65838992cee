-- uses: stock_days
WITH segments AS (
    SELECT trade_date, dimension, if(dimension = 'market', coalesce(market, ''), sector) AS segment,
        count(*) AS stocks, avg(change_pct) AS mean_change_pct, sum(volume) AS volume
    FROM stock_days, (VALUES ('market'), ('sector')) dimensions (dimension)
    GROUP BY ALL
)
SELECT *, 100 * (volume / nullif(lag(volume) OVER (PARTITION BY dimension, segment ORDER BY trade_date), 0) - 1)
    AS volume_change_pct
FROM segments
