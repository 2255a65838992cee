-- uses: stock_days
WITH counts AS (
    SELECT trade_date, coalesce(d.sector, '') AS sector,
        count(*) FILTER (advancing) AS advancers, count(*) FILTER (NOT advancing) AS decliners
    FROM stock_days d GROUP BY trade_date, ROLLUP (d.sector)
)
SELECT *, advancers / (advancers + decliners) AS advance_ratio,
    CAST(sum(advancers - decliners) OVER (PARTITION BY sector ORDER BY trade_date) AS BIGINT) AS breadth_line
FROM counts
