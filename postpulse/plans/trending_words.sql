-- Per UTC day, the 20 words whose number of posts grew most over the day before.
WITH posts AS (
  SELECT CAST(make_timestamp(epoch_us(event_timestamp)) AS DATE) AS day, clean_text
  FROM post_events WHERE event_timestamp IS NOT NULL AND clean_text IS NOT NULL
),
words AS (
  SELECT day, unnest(list_distinct(regexp_split_to_array(clean_text, '[ \t\n\v\f\r]+'))) AS word FROM posts
),
counts AS (SELECT day, word, count(*) AS posts FROM words WHERE word <> '' GROUP BY ALL),
compared AS (
  SELECT c.day, c.word, c.posts, coalesce(p.posts, 0) AS previous_posts
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.day = c.day - 1
  WHERE c.day - 1 IN (SELECT day FROM posts)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day
    ORDER BY (posts + 1) / (previous_posts + 1) DESC, posts DESC, word) AS rank
  FROM compared
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, CAST(posts AS BIGINT) AS posts, CAST(previous_posts AS BIGINT) AS previous_posts
FROM ranked WHERE rank <= 20
