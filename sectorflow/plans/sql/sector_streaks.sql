-- uses: final_streaks
SELECT book_id, metric, sector, last_date,
    max(streak) FILTER (side = 'top') AS top_streak, max(streak) FILTER (side = 'bottom') AS bottom_streak
FROM final_streaks GROUP BY ALL
