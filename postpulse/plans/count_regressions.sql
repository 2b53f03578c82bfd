-- Keys whose running total fell below an earlier batch's total.
WITH marked AS (
  SELECT u.*, (SELECT max(e.event_count) FROM summary_updates e
               WHERE e.window_start = u.window_start
                 AND e.subreddit IS NOT DISTINCT FROM u.subreddit
                 AND e.batch_id < u.batch_id) AS before
  FROM summary_updates u
)
SELECT window_start, subreddit,
       max(event_count) AS max_count,
       arg_max(event_count, batch_id) AS last_count,
       min(batch_id) FILTER (WHERE event_count < before) AS first_drop_batch
FROM marked
GROUP BY window_start, subreddit
HAVING min(batch_id) FILTER (WHERE event_count < before) IS NOT NULL
