-- topic_replay_duplicates: DuckDB statement of the result, over the stored tables as views.
SELECT min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM event_messages GROUP BY key, value HAVING count(*) >= 2
