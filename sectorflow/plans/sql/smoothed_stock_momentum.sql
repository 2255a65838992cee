-- uses: stock_days
SELECT stock_id, trade_date, turnover,
    list_reduce(so_far, lambda ema, day: 2 / 6 * day + (1 - 2 / 6) * ema) AS ema_5,
    list_reduce(so_far, lambda ema, day: 2 / 21 * day + (1 - 2 / 21) * ema) AS ema_20,
    ema_5 / nullif(ema_20, 0) AS ratio_5_20
FROM (SELECT *, list(turnover) OVER (PARTITION BY stock_id ORDER BY trade_date) AS so_far FROM stock_days)
