-- Posts per community and stored size class.
SELECT subreddit, text_size, CAST(count(*) AS BIGINT) AS posts
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY subreddit, text_size
