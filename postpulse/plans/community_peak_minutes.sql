-- Each named community's busiest minute (earliest on a tie), rows and summed counts.
SELECT subreddit,
       min(window_start) FILTER (WHERE event_count = peak) AS peak_window_start,
       max(peak) AS peak_count,
       CAST(count(*) AS BIGINT) AS windows,
       CAST(sum(event_count) AS BIGINT) AS total_count
FROM (SELECT *, max(event_count) OVER (PARTITION BY subreddit) AS peak
      FROM window_summary WHERE subreddit IS NOT NULL)
GROUP BY subreddit
