-- The newest logged total of every window and community.
SELECT window_start,
       arg_max(window_end, batch_id) AS window_end,
       subreddit,
       arg_max(event_count, batch_id) AS event_count,
       max(batch_id) AS last_batch_id
FROM summary_updates
GROUP BY window_start, subreddit
