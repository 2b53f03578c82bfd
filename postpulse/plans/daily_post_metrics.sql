-- Posts, mean text length and distinct named communities per UTC date.
SELECT CAST(make_timestamp(epoch_us(event_timestamp)) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS total_events,
       CASE WHEN count(text_length) > 0
            THEN CAST((20 * sum(text_length) + count(text_length)) // (2 * count(text_length)) AS DOUBLE) / 10
       END AS avg_text_length,
       CAST(count(DISTINCT subreddit) AS BIGINT) AS communities
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
