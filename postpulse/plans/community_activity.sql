-- Posts per exact community value, NULL one group, most active first.
SELECT subreddit, CAST(count(*) AS BIGINT) AS event_count
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY subreddit
ORDER BY event_count DESC, subreddit ASC NULLS LAST
