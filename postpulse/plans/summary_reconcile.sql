-- Keys whose stored count (largest of its rows) differs from a recount of the events.
WITH stored AS (
  SELECT window_start, subreddit, max(event_count) AS summary_count
  FROM window_summary GROUP BY window_start, subreddit
),
counted AS (
  SELECT make_timestamp(epoch_us(event_timestamp) // 60000000 * 60000000) AT TIME ZONE 'UTC' AS window_start,
         subreddit, CAST(count(*) AS BIGINT) AS event_count
  FROM post_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.window_start, c.window_start) AS window_start,
       CASE WHEN s.window_start IS NOT NULL THEN s.subreddit ELSE c.subreddit END AS subreddit,
       s.summary_count, c.event_count,
       coalesce(s.summary_count, 0) - coalesce(c.event_count, 0) AS difference
FROM stored s FULL OUTER JOIN counted c
  ON s.window_start = c.window_start AND s.subreddit IS NOT DISTINCT FROM c.subreddit
WHERE coalesce(s.summary_count, 0) <> coalesce(c.event_count, 0)
