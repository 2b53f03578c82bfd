-- Summed counts and distinct windows per UTC day and community.
SELECT CAST(make_timestamp(epoch_us(window_start)) AS DATE) AS day,
       subreddit,
       CAST(sum(event_count) AS BIGINT) AS total_count,
       CAST(count(DISTINCT window_start) AS BIGINT) AS windows
FROM window_summary
GROUP BY ALL
