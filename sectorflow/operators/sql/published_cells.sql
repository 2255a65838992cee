SELECT book_id, metric, sector, $date(c.trade_date) AS trade_date, $number(cell) AS cell_value, false AS refreshed
FROM report_cells c
