-- Runs of consecutive minutes with posts in the event table but no row in the summary.
WITH counted AS (
  SELECT make_timestamp(epoch_us(event_timestamp) // 60000000 * 60000000) AT TIME ZONE 'UTC' AS window_start,
         epoch_us(event_timestamp) // 60000000 AS minute, subreddit, count(*) AS posts
  FROM post_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
),
missing AS (
  SELECT c.* FROM counted c
  WHERE NOT EXISTS (SELECT 1 FROM window_summary s
                    WHERE s.window_start = c.window_start AND s.subreddit IS NOT DISTINCT FROM c.subreddit)
),
runs AS (
  SELECT *, minute - row_number() OVER (PARTITION BY subreddit ORDER BY minute) AS run FROM missing
)
SELECT subreddit,
       make_timestamp(min(minute) * 60000000) AT TIME ZONE 'UTC' AS gap_start,
       make_timestamp((max(minute) + 1) * 60000000) AT TIME ZONE 'UTC' AS gap_end,
       CAST(count(*) AS BIGINT) AS missing_minutes,
       CAST(sum(posts) AS BIGINT) AS posts
FROM runs GROUP BY subreddit, run
