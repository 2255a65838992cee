-- uses: both_summaries, pending_sessions
SELECT * FROM both_summaries SEMI JOIN pending_sessions USING (trade_date)
