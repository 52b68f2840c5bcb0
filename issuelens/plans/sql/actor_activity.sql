-- actor_activity: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
cr AS (
    SELECT repoid, nullif(reponame, 'null') AS reponame, nullif(eventtype, 'null') AS eventtype, nullif(action, 'null') AS action, nullif("user", 'null') AS "user", nullif(title, 'null') AS title, nullif(issuebody, 'null') AS issuebody, nullif(issuestate, 'null') AS issuestate, nullif(commentbody, 'null') AS commentbody, nullif(created_at, 'null') AS created_at, nullif(closed_at, 'null') AS closed_at, nullif(eventtime, 'null') AS eventtime, seq
    FROM c
)
SELECT "user", count(*) AS events, count(DISTINCT reponame) AS repos,
    count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'opened') AS opened,
    count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'closed') AS closed,
    count(*) FILTER (WHERE eventtype = 'IssueCommentEvent') AS comments
FROM cr WHERE "user" IS NOT NULL
GROUP BY "user"
