-- uses: sector_summary, paired_sessions
SELECT * FROM sector_summary SEMI JOIN paired_sessions USING (trade_date)
