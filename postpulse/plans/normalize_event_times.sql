-- Each stored post's time as UTC ISO-8601 with six fraction digits.
SELECT id, created_at,
       strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS event_time_iso
FROM post_events
