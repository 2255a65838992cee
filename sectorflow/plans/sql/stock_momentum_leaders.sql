-- uses: momentum_summary, stock_momentum
WITH strongest AS (
    SELECT trade_date, sector, ratio_5_20 AS sector_ratio,
        CAST(row_number() OVER (PARTITION BY trade_date ORDER BY ratio_5_20 DESC, sector) AS INT) AS sector_place
    FROM momentum_summary SEMI JOIN sector_names USING (sector)
    WHERE ratio_5_20 IS NOT NULL
    QUALIFY sector_place <= 5
)
SELECT trade_date, sector_place,
    CAST(row_number() OVER (PARTITION BY trade_date, sector ORDER BY ma_5 - ma_20 DESC, stock_id) AS INT)
        AS stock_place,
    sector, sector_ratio, stock_id, ma_5 - ma_20 AS added_turnover, ratio_5_20 AS stock_ratio
FROM strongest JOIN stock_momentum USING (trade_date, sector)
QUALIFY stock_place <= 5
