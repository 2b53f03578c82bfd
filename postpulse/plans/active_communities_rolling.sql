-- Distinct communities and posts in the hour, the 24 hours and the 168 hours up to each hour with posts.
WITH seen AS (
  SELECT DISTINCT epoch_us(event_timestamp) // 3600000000 AS hour, subreddit, id FROM post_events WHERE event_timestamp IS NOT NULL
)
SELECT make_timestamp(h.hour * 3600000000) AT TIME ZONE 'UTC' AS hour_start,
       count(DISTINCT s.subreddit) FILTER (s.hour = h.hour) AS communities_hour,
       count(DISTINCT s.subreddit) FILTER (s.hour > h.hour - 24) AS communities_day,
       count(DISTINCT s.subreddit) AS communities_week,
       count(DISTINCT s.id) FILTER (s.hour = h.hour) AS posts_hour,
       count(DISTINCT s.id) FILTER (s.hour > h.hour - 24) AS posts_day,
       count(DISTINCT s.id) AS posts_week
FROM (SELECT DISTINCT hour FROM seen) h JOIN seen s ON s.hour BETWEEN h.hour - 167 AND h.hour
GROUP BY h.hour
