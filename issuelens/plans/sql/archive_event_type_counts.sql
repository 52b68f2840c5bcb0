-- archive_event_type_counts: DuckDB statement of the result, over the stored tables as views.
WITH lines AS (SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM (SELECT DISTINCT file, line_no, line FROM archive_lines)),
typed AS (SELECT CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type
    FROM lines WHERE coalesce(json_type(j) = 'OBJECT', false))
SELECT type, count(*) AS events, coalesce(lower(type) LIKE '%issue%', false) AS kept
FROM typed
GROUP BY 1
