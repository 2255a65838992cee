-- uses: log_lines
WITH lines AS (
    SELECT book_id, trade_date, sector, cap_band,
        CASE WHEN cap_band = '全体' THEN -1
            WHEN cap_band IN ('小型', '中型', '大型', '超大型') THEN 1 ELSE 0 END AS sign,
        coalesce($grouped(advancers), 0) AS up, coalesce($grouped(decliners), 0) AS down,
        coalesce($grouped(turnover), 0) AS traded
    FROM log_lines WHERE product = 'sector' AND is_keyed
)
SELECT * FROM (
    SELECT book_id, trade_date, sector, count(*) AS lines,
        NOT bool_or(sign = -1) AS no_total, NOT bool_or(sign = 1) AS no_bands,
        count(*) FILTER (sign != 0) > count(DISTINCT cap_band) FILTER (sign != 0) AS repeated_band,
        bool_or(sign = 0) AS bad_label,
        count(*) FILTER (sign = -1) = 1 AND bool_or(sign = 1)
            AND greatest(abs(sum(sign * up)), abs(sum(sign * down)), abs(sum(sign * traded))) >= 0.5 AS sums_differ
    FROM lines GROUP BY ALL
)
WHERE no_total OR no_bands OR repeated_band OR bad_label OR sums_differ
