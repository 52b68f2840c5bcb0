-- repeated_archive_events: DuckDB statement of the result, over the stored tables as views.
WITH lines AS (SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM (SELECT DISTINCT file, line_no, line FROM archive_lines))
SELECT event_id, count(*) AS copies, count(DISTINCT file) AS files, count(DISTINCT line) = 1 AS identical
FROM (SELECT json_extract_string(j, '$.id') AS event_id, file, line FROM lines WHERE coalesce(json_type(j) = 'OBJECT', false))
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
