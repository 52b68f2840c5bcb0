-- archive_rejects: DuckDB statement of the result, over the stored tables as views.
WITH lines AS (SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM (SELECT DISTINCT file, line_no, line FROM archive_lines))
SELECT file, line_no, CASE WHEN NOT coalesce(coalesce(json_type(j) = 'OBJECT', false), false) THEN 'bad_json' ELSE 'no_type' END AS reason, line
FROM lines
WHERE NOT coalesce(coalesce(json_type(j) = 'OBJECT', false), false) OR (CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END) IS NULL
