-- One row per window and community, holding the largest stored count.
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, subreddit,
       max(event_count) AS event_count
FROM window_summary
GROUP BY window_start, subreddit
