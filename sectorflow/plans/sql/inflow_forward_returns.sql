-- uses: momentum_summary, index_returns
WITH signals AS (
    SELECT trade_date, side, CAST(row_number() OVER board AS INT) AS place, sector, ratio_5_20
    FROM momentum_summary SEMI JOIN sector_names USING (sector), (VALUES ('top', -1), ('bottom', 1)) sides (side, sign)
    WHERE ratio_5_20 IS NOT NULL
    WINDOW board AS (PARTITION BY trade_date, side ORDER BY sign * ratio_5_20, sector)
    QUALIFY place <= 5
), outlooks AS (
    SELECT s.*, list(1 + index_return / 100 ORDER BY r.trade_date) FILTER (is_fresh) AS factors
    FROM signals s LEFT JOIN index_returns r ON r.sector = s.sector AND r.trade_date > s.trade_date
    GROUP BY ALL
)
SELECT * EXCLUDE (factors),
    CASE WHEN len(factors) >= 1 THEN 100 * (list_product(factors[:1]) - 1) END AS return_1,
    CASE WHEN len(factors) >= 5 THEN 100 * (list_product(factors[:5]) - 1) END AS return_5,
    CASE WHEN len(factors) >= 20 THEN 100 * (list_product(factors[:20]) - 1) END AS return_20
FROM outlooks
