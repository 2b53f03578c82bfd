-- Posts and mean text length by every subset of day, community and size class.
WITH posts AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, subreddit, text_size, text_length
  FROM post_events WHERE event_timestamp IS NOT NULL
)
SELECT CASE WHEN grouping(day, subreddit, text_size) = 7 THEN 'all' ELSE concat_ws(',',
         CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(subreddit) = 0 THEN 'subreddit' END,
         CASE WHEN grouping(text_size) = 0 THEN 'text_size' END) END AS level,
       day, subreddit, text_size, count(*) AS posts,
       (20 * sum(text_length) + count(text_length)) // (2 * count(text_length)) / 10.0 AS avg_text_length
FROM posts GROUP BY CUBE (day, subreddit, text_size) HAVING count(*) > 0
