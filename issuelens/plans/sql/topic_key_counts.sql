-- topic_key_counts: DuckDB statement of the result, over the stored tables as views.
SELECT decode(key) AS key, count(*) AS messages, count(*) / (SELECT count(*) FROM event_messages) AS share
FROM event_messages GROUP BY 1
