-- uses: report_grids
WITH grids AS (
    SELECT product, book_id, CAST(max(cell_text) FILTER (col_no > 1) AS DATE) AS latest, count(cell_value) AS filled
    FROM report_grids GROUP BY ALL
)
SELECT book_id,
    max(latest) FILTER (product = 'sector') AS ranking_date, max(filled) FILTER (product = 'sector') AS ranking_values,
    max(latest) FILTER (product = 'momentum') AS flow_date, max(filled) FILTER (product = 'momentum') AS flow_values
FROM grids GROUP BY book_id
