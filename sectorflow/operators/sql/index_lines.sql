SELECT * EXCLUDE (stamp), $compact_date(stamp) AS trade_date
FROM (SELECT *, regexp_extract(file_name, '^indices_([0-9]{8})\.csv$', 1) AS stamp FROM index_quotes)
