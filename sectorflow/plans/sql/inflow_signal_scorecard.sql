-- uses: inflow_forward_returns
WITH means AS (
    SELECT trade_date, side, unnest([1, 5, 20]) AS horizon,
        unnest([avg(return_1), avg(return_5), avg(return_20)]) AS earned
    FROM inflow_forward_returns GROUP BY trade_date, side
)
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month_start, horizon, count(*) AS sessions,
    avg(t.earned) AS top_return, avg(b.earned) AS bottom_return, avg(t.earned - b.earned) AS mean_spread,
    count(*) FILTER (t.earned - b.earned > 1e-6) / count(*) AS hit_rate
FROM means t JOIN means b USING (trade_date, horizon)
WHERE t.side = 'top' AND b.side = 'bottom' AND t.earned - b.earned IS NOT NULL
GROUP BY ALL
