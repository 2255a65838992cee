-- uses: stock_days, momentum_summary, official_sectors
WITH strongest AS (
    SELECT trade_date, sector, true AS is_held FROM momentum_summary SEMI JOIN official_sectors USING (sector)
    WHERE ratio_5_20 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY ratio_5_20 DESC, sector) <= 5
), caps AS (
    SELECT trade_date, stock_id, change_pct, dense_rank() OVER (ORDER BY trade_date) AS close_no,
        CASE WHEN market_cap > 0 THEN market_cap END AS cap, CASE WHEN is_held THEN cap END AS held
    FROM stock_days LEFT JOIN strongest USING (trade_date, sector)
), weights AS (
    SELECT *, held / sum(held) OVER day AS weight, cap / sum(cap) OVER day AS market_weight
    FROM caps WINDOW day AS (PARTITION BY close_no)
), daily AS (
    SELECT max(n.trade_date) AS day, count(p.weight) AS holdings,
        coalesce(sum(p.weight * n.change_pct), 0) AS return_pct,
        coalesce(sum(p.market_weight * n.change_pct), 0) AS benchmark_pct,
        sum(abs(coalesce(n.weight, 0) - coalesce(p.weight, 0))) / 2 AS traded_weight
    FROM weights n FULL JOIN (SELECT * REPLACE (close_no + 1 AS close_no) FROM weights) p USING (close_no, stock_id)
    WHERE close_no > 1 GROUP BY close_no HAVING day IS NOT NULL
), grown AS (
    SELECT day AS trade_date, * EXCLUDE (day), product(1 + return_pct / 100) OVER (ORDER BY day) AS equity,
        product(1 + benchmark_pct / 100) OVER (ORDER BY day) AS benchmark_equity
    FROM daily
)
SELECT *, 1 - equity / greatest(max(equity) OVER (ORDER BY trade_date), 1) AS drawdown FROM grown
