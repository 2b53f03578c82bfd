-- Hours in which a community has three posts or more and over three times its hourly mean of the day before.
WITH hourly AS (
  SELECT epoch_us(event_timestamp) // 3600000000 AS hour, subreddit, count(*) AS posts
  FROM post_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT h.hour, h.subreddit, h.posts,
         (SELECT coalesce(sum(p.posts), 0) FROM hourly p
          WHERE p.subreddit IS NOT DISTINCT FROM h.subreddit AND p.hour BETWEEN h.hour - 24 AND h.hour - 1) AS previous
  FROM hourly h
)
SELECT make_timestamp(hour * 3600000000) AT TIME ZONE 'UTC' AS hour_start, subreddit,
       CAST(posts AS BIGINT) AS posts, CAST(previous AS BIGINT) AS previous_day_posts
FROM compared
WHERE posts >= 3 AND 24 * posts > 3 * previous AND hour >= (SELECT min(hour) FROM hourly) + 24
