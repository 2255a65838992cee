-- uses: stock_days
WITH runs AS (
    SELECT stock_id, stock_name, market, sector, min(trade_date) AS valid_from, count(*) AS days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY trade_date)
            - row_number() OVER (PARTITION BY stock_id, stock_name, market, sector ORDER BY trade_date) AS run
        FROM stock_days
    )
    GROUP BY stock_id, stock_name, market, sector, run
)
SELECT stock_id, CAST(row_number() OVER in_order AS INT) AS version_no, stock_name, market, sector,
    valid_from, lead(valid_from) OVER in_order AS valid_to, days AS stock_days
FROM runs WINDOW in_order AS (PARTITION BY stock_id ORDER BY valid_from)
