-- uses: both_summaries, sessions
SELECT * FROM both_summaries WHERE trade_date = (SELECT max(trade_date) FROM sessions)
