-- Stored rows whose derived columns differ from the enrichment rules, NULL equal to NULL.
WITH fresh AS (
  SELECT *,
         CAST(length(text) AS INTEGER) AS f_length,
         trim(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), ' ') AS f_clean,
         CASE
           WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}$')
             THEN try_cast(created_at || 'T00:00:00Z' AS TIMESTAMPTZ)
           WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at
                                ELSE created_at || 'Z' END AS TIMESTAMPTZ)
         END AS f_time
  FROM post_events
),
judged AS (
  SELECT *,
         CASE WHEN f_length < 45 THEN 'short' WHEN f_length <= 55 THEN 'medium' ELSE 'long' END AS f_size,
         CASE WHEN contains(f_clean, 'kafka') THEN 1 ELSE 0 END AS f_kafka,
         CASE WHEN contains(f_clean, 'spark') THEN 1 ELSE 0 END AS f_spark,
         CASE WHEN contains(f_clean, 'python') THEN 1 ELSE 0 END AS f_python,
         CAST(epoch_us(f_time) // 3600000000 % 24 AS INTEGER) AS f_hour
  FROM fresh
)
SELECT id, text, created_at,
       concat_ws(',',
         CASE WHEN text_length IS DISTINCT FROM f_length THEN 'text_length' END,
         CASE WHEN text_size IS DISTINCT FROM f_size THEN 'text_size' END,
         CASE WHEN clean_text IS DISTINCT FROM f_clean THEN 'clean_text' END,
         CASE WHEN mentions_kafka IS DISTINCT FROM f_kafka THEN 'mentions_kafka' END,
         CASE WHEN mentions_spark IS DISTINCT FROM f_spark THEN 'mentions_spark' END,
         CASE WHEN mentions_python IS DISTINCT FROM f_python THEN 'mentions_python' END,
         CASE WHEN event_timestamp IS DISTINCT FROM f_time THEN 'event_timestamp' END,
         CASE WHEN event_hour IS DISTINCT FROM f_hour THEN 'event_hour' END) AS mismatched
FROM judged
WHERE mismatched <> ''
