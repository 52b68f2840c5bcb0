-- flatten_event_messages: DuckDB statement of the result, over the stored tables as views.
SELECT json_extract_string(j, '$.repo.id') AS repoid_text,
    json_extract_string(j, '$.repo.name') AS reponame, json_extract_string(j, '$.type') AS eventtype, json_extract_string(j, '$.payload.action') AS action,
    json_extract_string(j, '$.actor.login') AS "user", json_extract_string(j, '$.payload.issue.title') AS title, json_extract_string(j, '$.payload.issue.body') AS issuebody,
    json_extract_string(j, '$.payload.issue.state') AS issuestate, json_extract_string(j, '$.payload.comment.body') AS commentbody,
    json_extract_string(j, '$.payload.issue.created_at') AS created_at, json_extract_string(j, '$.payload.issue.closed_at') AS closed_at,
    json_extract_string(j, '$.created_at') AS eventtime, "offset" AS seq
FROM (SELECT "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM event_messages)
