-- uses: stock_lines
WITH RECURSIVE listings AS (
    SELECT stock_id, nullif(stock_name, '') AS name, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM stock_lines WHERE trade_date IS NOT NULL AND stock_id IS NOT NULL GROUP BY ALL
), reach (stock_id, other_id) AS (
    SELECT stock_id, stock_id FROM listings
    UNION
    SELECT reach.stock_id, b.stock_id
    FROM reach JOIN listings a ON a.stock_id = other_id JOIN listings b ON b.name = a.name
)
SELECT reach.stock_id, min(other_id) AS company_id, count(DISTINCT other_id) AS company_ids,
    count(DISTINCT name) AS company_names, min(first_day) AS first_session, max(last_day) AS last_session
FROM reach JOIN listings ON listings.stock_id = other_id
GROUP BY reach.stock_id
