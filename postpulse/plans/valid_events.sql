-- Stored posts that have an event time, all columns, repeats kept.
SELECT * FROM post_events WHERE event_timestamp IS NOT NULL
