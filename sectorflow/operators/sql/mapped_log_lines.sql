-- uses: log_lines
SELECT l.* REPLACE (coalesce(n.sector, l.sector) AS sector)
FROM log_lines l LEFT JOIN sector_names n ON n.raw_sector = l.sector
