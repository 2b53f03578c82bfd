-- Per minute and community, the larger of the stored count and a recount of the events.
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, subreddit, CAST(max(event_count) AS BIGINT) AS event_count
FROM (
  SELECT window_start, subreddit, event_count FROM window_summary
  UNION ALL
  SELECT make_timestamp(epoch_us(event_timestamp) // 60000000 * 60000000) AT TIME ZONE 'UTC', subreddit, count(*)
  FROM post_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
GROUP BY window_start, subreddit
