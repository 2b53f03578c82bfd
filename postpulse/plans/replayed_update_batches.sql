-- Batches in which some key occurs more than once, with total, distinct and copy counts.
WITH per_key AS (
  SELECT batch_id, window_start, subreddit, count(*) AS n FROM summary_updates GROUP BY ALL
),
flagged AS (SELECT batch_id FROM per_key GROUP BY batch_id HAVING max(n) > 1),
totals AS (SELECT batch_id, count(*) AS t FROM summary_updates GROUP BY batch_id),
uniques AS (SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM summary_updates) GROUP BY batch_id)
SELECT batch_id, CAST(t AS BIGINT) AS total_rows, CAST(d AS BIGINT) AS distinct_rows,
       CAST(t // d AS BIGINT) AS copies
FROM totals JOIN uniques USING (batch_id)
WHERE batch_id IN (SELECT batch_id FROM flagged)
