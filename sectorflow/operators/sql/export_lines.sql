SELECT *, trade_date IS NOT NULL AND coalesce(sector, '') != '' AS is_keyed
FROM (
    SELECT * REPLACE ($date(trade_date) AS trade_date)
    FROM (
        SELECT 'sector' AS product, * FROM sector_exports
        UNION ALL BY NAME
        SELECT 'momentum' AS product, * FROM momentum_exports
    )
)
