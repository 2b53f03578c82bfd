-- Posts and mean text length per stored event hour.
SELECT event_hour,
       CAST(count(*) AS BIGINT) AS posts,
       CASE WHEN count(text_length) > 0
            THEN CAST((20 * sum(text_length) + count(text_length)) // (2 * count(text_length)) AS DOUBLE) / 10
       END AS avg_text_length
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY event_hour
