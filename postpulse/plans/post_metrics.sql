-- Posts with an event time and their mean text length, rounded once, halves up.
SELECT CAST(count(*) AS BIGINT) AS total_events,
       CASE WHEN count(text_length) > 0
            THEN CAST((20 * sum(text_length) + count(text_length)) // (2 * count(text_length)) AS DOUBLE) / 10
       END AS avg_text_length
FROM post_events
WHERE event_timestamp IS NOT NULL
