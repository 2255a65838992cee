SELECT sector, min(sector_ord) AS sector_ord, row_number() OVER (ORDER BY min(sector_ord), sector) AS slot
FROM sector_names
GROUP BY sector
