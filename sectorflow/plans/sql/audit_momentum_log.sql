-- uses: log_lines
WITH ratios AS (
    SELECT book_id, trade_date, sector, line_id,
        unnest([$number(ratio_5_20), $number(ratio_3_10)]) AS logged,
        unnest([$grouped(ma_5) / nullif($grouped(ma_20), 0), $grouped(ma_3) / nullif($grouped(ma_10), 0)]) AS implied
    FROM log_lines WHERE product = 'momentum' AND is_keyed
)
SELECT book_id, trade_date, sector, count(DISTINCT line_id) AS lines, count(DISTINCT line_id) > 1 AS repeated_key,
    bool_or(logged IS NULL AND implied IS NOT NULL) AS lost_ratio,
    coalesce(bool_or(abs(logged - implied) > 0.001), false) AS wrong_ratio
FROM ratios GROUP BY book_id, trade_date, sector
HAVING repeated_key OR lost_ratio OR wrong_ratio
