-- Post ids held by several rows, with the number of distinct versions.
SELECT id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT *, count(*) AS n FROM post_events WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id
HAVING sum(n) >= 2
