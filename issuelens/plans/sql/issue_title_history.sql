-- issue_title_history: DuckDB statement of the result, over the stored tables as views.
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
)
SELECT i.repoid, i.created_at, i.titles, l.title AS latest_title, i.edits
FROM (
    SELECT repoid, created_at, count(DISTINCT title) AS titles,
        count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'edited') AS edits
    FROM c WHERE repoid IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repoid, created_at
) i
JOIN latest l ON l.repoid = i.repoid AND l.created_at = i.created_at
WHERE i.titles >= 2
