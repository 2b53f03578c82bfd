-- Stored summary with every updated key replaced by its newest logged total.
WITH newest AS (
  SELECT window_start, arg_max(window_end, batch_id) AS window_end, subreddit,
         arg_max(event_count, batch_id) AS event_count
  FROM summary_updates
  GROUP BY window_start, subreddit
)
SELECT s.window_start, s.window_end, s.subreddit, s.event_count
FROM window_summary s
WHERE NOT EXISTS (SELECT 1 FROM newest u
                  WHERE u.window_start = s.window_start
                    AND u.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL
SELECT window_start, window_end, subreddit, event_count FROM newest
