-- read_archive_events: DuckDB statement of the result, over the stored tables as views.
WITH lines AS (SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM (SELECT DISTINCT file, line_no, line FROM archive_lines))
SELECT file, line_no, json_extract_string(j, '$.id') AS event_id, (CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END) AS type,
    json_extract_string(j, '$.created_at') AS created_at, json_extract_string(j, '$.repo.id') AS repo_id, json_extract_string(j, '$.repo.name') AS repo_name,
    json_extract_string(j, '$.actor.login') AS actor_login, json_extract_string(j, '$.payload.action') AS action, line
FROM lines WHERE coalesce(json_type(j) = 'OBJECT', false)
