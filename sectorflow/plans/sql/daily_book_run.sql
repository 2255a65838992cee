-- uses: book_statuses, daily_loaded_logs
SELECT book_statuses.*, ranking_date, ranking_values,
    if(status = 'ok', flow_date, NULL) AS flow_date, if(status = 'ok', flow_values, NULL) AS flow_values,
    if(status = 'ok', trade_date, NULL) AS digest_date, if(status = 'ok', message, NULL) AS message
FROM book_statuses
LEFT JOIN $over(daily_loaded_logs, grid_facts) USING (book_id)
LEFT JOIN $over(daily_loaded_logs, digest_messages) USING (book_id)
