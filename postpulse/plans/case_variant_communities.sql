-- Names that differ only in case or surrounding white space.
SELECT lower(regexp_replace(subreddit, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS name_key,
       CAST(count(DISTINCT subreddit) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS posts
FROM post_events
WHERE subreddit IS NOT NULL
GROUP BY name_key
HAVING count(DISTINCT subreddit) >= 2
