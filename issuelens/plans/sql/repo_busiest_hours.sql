-- repo_busiest_hours: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
)
SELECT reponame, hour, count(*) AS events,
    count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'closed') AS closed,
    count(*) FILTER (WHERE eventtype = 'IssueCommentEvent') AS comments
FROM (SELECT *, CASE WHEN (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END) IS NOT NULL THEN CAST(substr(eventtime, 12, 2) AS INTEGER) END AS hour FROM c)
WHERE hour IS NOT NULL AND reponame IS NOT NULL
GROUP BY reponame, hour
