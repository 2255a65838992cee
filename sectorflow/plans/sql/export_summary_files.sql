-- uses: sector_summary, momentum_summary
WITH labels (cap_band, band_label) AS (
    VALUES ('small', '小型'), ('mid', '中型'), ('large', '大型'), ('mega', '超大型'), ('all', '全体')
)
SELECT strftime(trade_date, '%Y%m%d_sector_summary.csv') AS file_name,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY cap_band = 'all', sector, band_label) AS INT)
        AS record_no,
    '日付,業種,時価総額帯,上昇銘柄数,下落銘柄数,時価総額加重平均騰落率,売買代金合計,平均騰落率順位' AS header,
    strftime(trade_date, '%Y/%m/%d') AS date_cell, sector, band_label,
    CAST(turnover AS DOUBLE) AS turnover, return_pct AS metric_value
FROM sector_summary JOIN labels USING (cap_band)
UNION ALL
SELECT strftime(trade_date, '%Y%m%d_momentum_summary.csv'),
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY sector) AS INT),
    '日付,業種,売買代金（千円）,売買代金3日平均,売買代金5日平均,売買代金10日平均,売買代金20日平均,'
        || '売買代金5日平均/20日平均比率,売買代金3日平均/10日平均比率',
    strftime(trade_date, '%Y/%m/%d'), sector, NULL, turnover, ratio_5_20
FROM momentum_summary
