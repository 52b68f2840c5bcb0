-- archive_to_issue_table: DuckDB statement of the result, over the stored tables as views.
WITH cand AS (
    SELECT file, line_no, (CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.repo.id') AS BIGINT)
          WHEN json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.repo.id'), '^[0-9]+$')
          THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END) AS repoid,
        json_extract_string(j, '$.repo.name') AS reponame, (CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END) AS eventtype, json_extract_string(j, '$.payload.action') AS action,
        json_extract_string(j, '$.actor.login') AS "user", json_extract_string(j, '$.payload.issue.title') AS title, json_extract_string(j, '$.payload.issue.body') AS issuebody,
        json_extract_string(j, '$.payload.issue.state') AS issuestate, json_extract_string(j, '$.payload.comment.body') AS commentbody,
        json_extract_string(j, '$.payload.issue.created_at') AS created_at, json_extract_string(j, '$.payload.issue.closed_at') AS closed_at,
        json_extract_string(j, '$.created_at') AS eventtime,
        (CASE WHEN regexp_matches(json_extract_string(j, '$.id'), '^[0-9]+$') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END) AS seq
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM archive_lines)
    WHERE coalesce(json_type(j) = 'OBJECT', false) AND coalesce(lower((CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END)) LIKE '%issue%', false)
),
arows AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY file DESC, line_no DESC) AS rn
        FROM cand WHERE repoid IS NOT NULL AND seq IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
)
SELECT * FROM arows
