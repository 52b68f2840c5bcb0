-- restore_null_text: DuckDB statement of the result, over the stored tables as views.
SELECT repoid, nullif(reponame, 'null') AS reponame, nullif(eventtype, 'null') AS eventtype, nullif(action, 'null') AS action, nullif("user", 'null') AS "user", nullif(title, 'null') AS title, nullif(issuebody, 'null') AS issuebody, nullif(issuestate, 'null') AS issuestate, nullif(commentbody, 'null') AS commentbody, nullif(created_at, 'null') AS created_at, nullif(closed_at, 'null') AS closed_at, nullif(eventtime, 'null') AS eventtime, seq
FROM issue_log
