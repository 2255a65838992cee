-- uses: sessions, index_lines
SELECT trade_date FROM sessions WHERE trade_date IN (SELECT trade_date FROM index_lines)
