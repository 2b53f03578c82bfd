-- Posts and keyword-flagged posts per community, from the stored flags.
SELECT subreddit,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(sum(mentions_kafka) AS BIGINT) AS kafka_posts,
       CAST(sum(mentions_spark) AS BIGINT) AS spark_posts,
       CAST(sum(mentions_python) AS BIGINT) AS python_posts
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY subreddit
