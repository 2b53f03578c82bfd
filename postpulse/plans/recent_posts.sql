-- The 20 newest stored posts; ties by id ascending, NULL id last.
SELECT event_timestamp, subreddit, text, text_length, text_size
FROM post_events
WHERE event_timestamp IS NOT NULL
ORDER BY event_timestamp DESC, id ASC NULLS LAST
LIMIT 20
