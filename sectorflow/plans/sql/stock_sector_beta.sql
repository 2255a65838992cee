-- uses: stock_days, index_returns
SELECT stock_id, count(*) AS observations,
    regr_intercept(change_pct, index_return) AS alpha, regr_slope(change_pct, index_return) AS beta,
    CASE WHEN count(DISTINCT change_pct) > 1 THEN pow(corr(change_pct, index_return), 2) END AS r_squared
FROM stock_days JOIN index_returns USING (trade_date, sector)
WHERE is_fresh AND change_pct IS NOT NULL
GROUP BY stock_id
HAVING count(*) >= 20 AND count(DISTINCT index_return) > 1
