-- uses: stock_days
WITH ranked AS (
    SELECT trade_date, stock_id, sector, market_cap, coalesce(change_pct, 0) AS change_pct,
        market_cap / sum(market_cap) OVER peers AS raw_weight, greatest(0.1, 1 / count(*) OVER peers) AS ceiling,
        row_number() OVER (peers ORDER BY market_cap DESC, stock_id DESC) - 1 AS larger,
        sum(market_cap) OVER (peers ORDER BY market_cap, stock_id) AS rest
    FROM stock_days WHERE market_cap > 0
    WINDOW peers AS (PARTITION BY trade_date, sector)
), capped AS (
    SELECT *, least(ceiling, market_cap * max((1 - larger * ceiling) / rest) OVER (PARTITION BY trade_date, sector))
        AS capped_weight
    FROM ranked
)
SELECT trade_date, stock_id, sector, raw_weight, capped_weight,
    sum(capped_weight * change_pct) OVER (PARTITION BY trade_date, sector) AS sector_return
FROM capped
