-- uses: stock_lines
SELECT trade_date, max(landed_at) AS landed_at,
    row_number() OVER (ORDER BY trade_date) AS session_no,
    row_number() OVER (ORDER BY trade_date DESC) AS recency,
    row_number() OVER (ORDER BY max(landed_at), trade_date) AS landing_no
FROM stock_lines
WHERE trade_date IS NOT NULL
GROUP BY trade_date
