-- key_collisions: DuckDB statement of the result, over the stored tables as views.
SELECT repoid, eventtime, count(DISTINCT seq) AS events, max(seq) AS kept_seq, count(DISTINCT "user") AS users
FROM issue_log
WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
GROUP BY repoid, eventtime
HAVING count(DISTINCT seq) > 1
