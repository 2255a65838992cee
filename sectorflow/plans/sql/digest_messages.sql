-- uses: digest_leaderboards
WITH entries AS (
    SELECT *, concat_ws(' | ', place, sector,
        CASE WHEN metric = 'return_pct' THEN
            coalesce(CAST(advancers AS TEXT), 'nan') || '/' || coalesce(CAST(total AS TEXT), 'nan')
                || ' (' || coalesce(printf('%.2f', advance_ratio), 'nan') || ')' END,
        coalesce(printf('%.2f', metric_value), 'nan'), streak) || chr(10) AS line
    FROM digest_leaderboards
), metrics (metric, title, header, rule) AS (
    VALUES ('return_pct', '騰落率', '順位 | 業種 | 上昇率 | 平均騰落率 | 連続日数', 46),
        ('ratio_5_20', '売買代金5日平均/20日平均 比率', '順位 | 業種 | 比率 | 連続日数', 29)
), sides (side, ending) AS (
    VALUES ('top', 'トップ5'), ('bottom', 'ボトム5')
), sections AS (
    SELECT book_id, trade_date, metric, side,
        concat('```業種別 ', title, ending, chr(10), '```', header, chr(10), repeat('-', rule), chr(10),
            string_agg(line, '' ORDER BY place), '```', chr(10)) AS section
    FROM (SELECT DISTINCT book_id, trade_date FROM entries) CROSS JOIN metrics CROSS JOIN sides
        LEFT JOIN entries USING (book_id, trade_date, metric, side)
    GROUP BY book_id, trade_date, metric, side, title, ending, header, rule
)
SELECT *, '{"content":"' || replace(replace(replace(message, '\', '\\'), '"', '\"'), chr(10), '\n') || '"}' AS payload
FROM (
    SELECT book_id, trade_date,
        concat('📊 ', strftime(trade_date, '%Y/%m/%d'), ' モメンタムショートサマリー', chr(10), chr(10),
            string_agg(section, '' ORDER BY metric DESC, side DESC)) AS message
    FROM sections GROUP BY book_id, trade_date
)
