-- daily_issue_activity: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
)
SELECT reponame, day, count(*) AS events,
    count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'opened') AS opened,
    count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'closed') AS closed,
    count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'reopened') AS reopened,
    count(*) FILTER (WHERE eventtype = 'IssueCommentEvent') AS comments
FROM (
    SELECT *, CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(substr(eventtime, 1, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM c
)
WHERE day IS NOT NULL AND reponame IS NOT NULL
GROUP BY reponame, day
