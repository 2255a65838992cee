-- uses: log_lines, official_sectors
WITH lines AS (
    SELECT product, book_id, trade_date, sector,
        $number(return_pct) AS return_pct, $number(ratio_5_20) AS ratio_5_20, $number(ratio_3_10) AS ratio_3_10
    FROM log_lines
    WHERE is_keyed AND (product = 'momentum' OR cap_band = '全体')
), books AS (
    SELECT product, book_id FROM lines GROUP BY ALL HAVING count(*) = count(DISTINCT (trade_date, sector))
), dates AS (
    SELECT * FROM (SELECT DISTINCT product, book_id, trade_date FROM lines JOIN books USING (product, book_id))
    QUALIFY row_number() OVER (PARTITION BY product, book_id ORDER BY trade_date DESC) <= 120
), grid_columns AS (
    SELECT *, row_number() OVER (PARTITION BY product, book_id ORDER BY trade_date NULLS FIRST) AS col_no
    FROM (SELECT * FROM dates UNION ALL BY NAME SELECT * FROM books)
), blocks (product, block, title) AS (
    VALUES ('sector', 1, '業種別 時価総額加重平均騰落率'), ('sector', 2, '業種別 騰落率ランキング'),
        ('momentum', 1, '業種別 売買代金5日平均/20日平均比率'), ('momentum', 2, '業種別 売買代金3日平均/10日平均比率')
), grid_rows AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY block, slot) AS row_no
    FROM (
        SELECT product, block, slot, NULL AS label FROM blocks, range(-4, -1) blank (slot) WHERE block = 2
        UNION ALL SELECT product, block, -1, title FROM blocks
        UNION ALL SELECT product, block, 0, '業種' FROM blocks
        UNION ALL SELECT product, block, slot, sector FROM blocks, official_sectors
    )
), cell_values AS (
    SELECT product, book_id, trade_date, slot,
        coalesce(return_pct, ratio_5_20) AS upper_value,
        CASE WHEN return_pct IS NULL THEN ratio_3_10
            ELSE rank() OVER (PARTITION BY product, book_id, trade_date ORDER BY return_pct DESC NULLS LAST)
        END AS lower_value
    FROM lines JOIN official_sectors USING (sector)
)
SELECT product, book_id, CAST(row_no AS INT) AS row_no, CAST(col_no AS INT) AS col_no,
    CASE WHEN col_no = 1 THEN label WHEN slot = 0 THEN strftime(trade_date, '%Y/%m/%d') END AS cell_text,
    CASE WHEN block = 1 THEN upper_value ELSE lower_value END AS cell_value
FROM grid_columns JOIN grid_rows USING (product) LEFT JOIN cell_values USING (product, book_id, trade_date, slot)
