-- uses: index_lines
SELECT * FROM (
    SELECT trade_date, index_name AS sector, $number(change_pct) AS index_return,
        coalesce($date(row_date) = trade_date, false) AS is_fresh
    FROM index_lines
    WHERE trade_date IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY trade_date, index_name)
)
WHERE index_return IS NOT NULL
