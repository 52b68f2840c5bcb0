-- late_archive_events: DuckDB statement of the result, over the stored tables as views.
WITH lines AS (SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM (SELECT DISTINCT file, line_no, line FROM archive_lines))
SELECT file, count(*) AS lines, count(*) FILTER (WHERE t < s) AS late_lines,
    CAST(max(CASE WHEN t < s THEN s - t END) AS BIGINT) AS max_late_seconds
FROM (
    SELECT file, (CASE WHEN regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ')) END) AS t,
        CASE WHEN regexp_matches(file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.json\.gz$')
             THEN epoch(try_strptime(substr(file, 1, 13), '%Y-%m-%d-%H')) END AS s
    FROM lines WHERE coalesce(json_type(j) = 'OBJECT', false)
)
WHERE t IS NOT NULL AND s IS NOT NULL
GROUP BY file
