-- stale_open_issues: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
latest AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, created_at ORDER BY eventtime DESC, seq DESC) AS rn
        FROM c
        WHERE repoid IS NOT NULL AND created_at IS NOT NULL
    )
    WHERE rn = 1
),
open_issues AS (
    SELECT repoid, created_at, reponame, title, eventtime, seq FROM latest WHERE issuestate = 'open'
)
SELECT repoid, created_at, reponame, eventtime,
    ((SELECT max((CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END)) FROM c) - (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END)) / 3600.0 AS idle_hours
FROM open_issues
WHERE (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END) IS NOT NULL
  AND (SELECT max((CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END)) FROM c) - (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END) > 72 * 3600
