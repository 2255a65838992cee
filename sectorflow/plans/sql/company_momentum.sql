-- uses: stock_days, listing_lineage, sessions
WITH daily AS (
    SELECT company_id, trade_date, count(*) AS listings, sum(turnover) AS turnover
    FROM stock_days JOIN listing_lineage USING (stock_id) GROUP BY ALL
), history AS (
    SELECT daily.*,
        list_reverse(list(turnover) OVER (PARTITION BY company_id ORDER BY session_no RANGE 19 PRECEDING)) AS recent
    FROM daily JOIN sessions USING (trade_date)
)
SELECT * EXCLUDE (recent),
    list_avg(recent[:3]) AS ma_3, list_avg(recent[:5]) AS ma_5,
    list_avg(recent[:10]) AS ma_10, list_avg(recent) AS ma_20,
    ma_5 / nullif(ma_20, 0) AS ratio_5_20, ma_3 / nullif(ma_10, 0) AS ratio_3_10
FROM history
