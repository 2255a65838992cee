-- uses: daily_turnover
WITH shares AS (
    SELECT *, turnover / nullif(sum(turnover) OVER (PARTITION BY trade_date), 0) AS turnover_share
    FROM daily_turnover
)
SELECT *, avg(turnover_share) OVER earlier AS usual_share, turnover_share - usual_share AS share_shift
FROM shares
WINDOW earlier AS (PARTITION BY sector ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
