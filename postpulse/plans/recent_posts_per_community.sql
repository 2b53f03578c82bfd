-- The five newest posts of every community with their rank; ties by id, NULL id last.
SELECT subreddit, CAST(rank AS INTEGER) AS rank, event_timestamp, id, text, text_length, text_size
FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit
                               ORDER BY event_timestamp DESC, id ASC NULLS LAST) AS rank
  FROM post_events
  WHERE event_timestamp IS NOT NULL
)
WHERE rank <= 5
