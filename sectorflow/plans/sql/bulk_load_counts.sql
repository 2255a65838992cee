-- uses: export_lines, bulk_added_lines, log_lines
WITH files AS (
    SELECT e.product, e.book_id, e.file_name, count(*) AS offered,
        count(*) FILTER (NOT e.is_keyed) AS unkeyed, count(a.line_id) AS added
    FROM export_lines e LEFT JOIN bulk_added_lines a ON a.product = e.product AND a.line_id = e.line_id
    WHERE ends_with(e.file_name, '.csv')
    GROUP BY ALL
), sizes AS (
    SELECT product, book_id, count(*) AS old_lines FROM log_lines GROUP BY ALL
)
SELECT files.*, offered - unkeyed - added AS skipped,
    CAST(coalesce(old_lines, 0) + sum(added) OVER (PARTITION BY product, book_id ORDER BY file_name) AS BIGINT)
        AS total_after
FROM files LEFT JOIN sizes USING (product, book_id)
