-- Each post with the newest earlier post of its community; of several at one time, the one with the smallest id.
WITH instants AS (
  SELECT subreddit, event_timestamp, min(id) AS id FROM post_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
),
linked AS (
  SELECT subreddit, event_timestamp, lag(id) OVER w AS previous_id, lag(event_timestamp) OVER w AS previous_timestamp
  FROM instants WINDOW w AS (PARTITION BY subreddit ORDER BY event_timestamp)
)
SELECT p.id, p.subreddit, p.event_timestamp, l.previous_id, l.previous_timestamp,
       epoch_us(p.event_timestamp) - epoch_us(l.previous_timestamp) AS gap_us
FROM post_events p JOIN linked l ON p.event_timestamp = l.event_timestamp AND p.subreddit IS NOT DISTINCT FROM l.subreddit
