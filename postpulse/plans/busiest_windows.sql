-- The 20 rows with the largest counts; ties by start, then name, NULL last.
SELECT window_start, window_end, subreddit, event_count
FROM window_summary
ORDER BY event_count DESC, window_start ASC, subreddit ASC NULLS LAST
LIMIT 20
