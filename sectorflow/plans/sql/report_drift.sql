-- uses: published_cells, migrate_history_logs
WITH shown AS (
    SELECT c.* REPLACE (coalesce(n.sector, c.sector) AS sector)
    FROM published_cells c LEFT JOIN sector_names n ON n.raw_sector = c.sector
    WHERE trade_date IS NOT NULL AND metric IN ('return_pct', 'ratio_5_20', 'ratio_3_10')
), logged AS (
    SELECT book_id, trade_date, sector, 'return_pct' AS metric, return_pct AS log_value
    FROM migrate_history_logs WHERE sector_lines > 0
    UNION ALL
    SELECT book_id, trade_date, sector, unnest(['ratio_5_20', 'ratio_3_10']), unnest([ratio_5_20, ratio_3_10])
    FROM migrate_history_logs WHERE momentum_lines > 0
), compared AS (
    SELECT book_id, metric, max(trade_date) AS last_published, count(DISTINCT (trade_date, sector)) AS cells,
        count(DISTINCT (trade_date, sector)) FILTER (cell_value IS DISTINCT FROM log_value) AS differing_cells
    FROM shown LEFT JOIN logged USING (book_id, trade_date, sector, metric) GROUP BY ALL
)
SELECT book_id, metric, last_published, max(trade_date) AS last_logged,
    count(DISTINCT trade_date) FILTER (last_published IS NULL OR trade_date > last_published) AS dates_behind,
    coalesce(max(cells), 0) AS cells, coalesce(max(differing_cells), 0) AS differing_cells
FROM compared FULL JOIN logged USING (book_id, metric) GROUP BY ALL
