-- issue_lifecycle: DuckDB statement of the result, over the stored tables as views.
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
life AS (
    SELECT i.repoid, i.created_at, l.reponame, l.title, l.issuestate AS state, i.first_event, i.last_event,
        i.events, i.comments, i.closes, i.reopens
    FROM (
        SELECT repoid, created_at, min(eventtime) AS first_event, max(eventtime) AS last_event, count(*) AS events,
            count(*) FILTER (WHERE eventtype = 'IssueCommentEvent') AS comments,
            count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'closed') AS closes,
            count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'reopened') AS reopens
        FROM c WHERE repoid IS NOT NULL AND created_at IS NOT NULL
        GROUP BY repoid, created_at
    ) i
    JOIN latest l ON l.repoid = i.repoid AND l.created_at = i.created_at
)
SELECT * FROM life
