-- uses: report_grids
SELECT * EXCLUDE (product) FROM report_grids WHERE product = 'momentum'
