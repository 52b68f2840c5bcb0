-- hourly_archive_volume: DuckDB statement of the result, over the stored tables as views.
WITH lines AS (SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM (SELECT DISTINCT file, line_no, line FROM archive_lines))
SELECT hour, type, count(*) AS events
FROM (
    SELECT DISTINCT file, line_no, substr(json_extract_string(j, '$.created_at'), 1, 13) || ':00:00Z' AS hour, (CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END) AS type
    FROM lines
    WHERE coalesce(json_type(j) = 'OBJECT', false) AND (CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ')) END) IS NOT NULL
)
GROUP BY hour, type
