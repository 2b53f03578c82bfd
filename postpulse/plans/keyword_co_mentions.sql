-- Per community: posts, posts mentioning any tracked keyword, each keyword pair, and all three.
-- A NULL flag counts as no mention.
SELECT subreddit,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE coalesce(mentions_kafka, 0) = 1 OR coalesce(mentions_spark, 0) = 1
                                OR coalesce(mentions_python, 0) = 1) AS BIGINT) AS any_keyword_posts,
       CAST(count(*) FILTER (WHERE coalesce(mentions_kafka, 0) = 1 AND coalesce(mentions_spark, 0) = 1) AS BIGINT) AS kafka_spark_posts,
       CAST(count(*) FILTER (WHERE coalesce(mentions_kafka, 0) = 1 AND coalesce(mentions_python, 0) = 1) AS BIGINT) AS kafka_python_posts,
       CAST(count(*) FILTER (WHERE coalesce(mentions_spark, 0) = 1 AND coalesce(mentions_python, 0) = 1) AS BIGINT) AS spark_python_posts,
       CAST(count(*) FILTER (WHERE coalesce(mentions_kafka, 0) = 1 AND coalesce(mentions_spark, 0) = 1
                                AND coalesce(mentions_python, 0) = 1) AS BIGINT) AS all_keyword_posts
FROM post_events
WHERE event_timestamp IS NOT NULL
GROUP BY subreddit
