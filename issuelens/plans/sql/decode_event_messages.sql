-- decode_event_messages: DuckDB statement of the result, over the stored tables as views.
SELECT "offset", decode(key) AS key, decode(value) AS value FROM event_messages
