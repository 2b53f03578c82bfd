-- Posts per UTC minute and community, no watermark.
SELECT make_timestamp(epoch_us(event_timestamp) // 60000000 * 60000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((epoch_us(event_timestamp) // 60000000 + 1) * 60000000) AT TIME ZONE 'UTC' AS window_end,
       subreddit,
       CAST(count(*) AS BIGINT) AS event_count
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
