-- bot_close_share: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
closed AS (SELECT * FROM c WHERE eventtype = 'IssuesEvent' AND issuestate = 'closed')
SELECT reponame, count(*) AS closes,
    count(*) FILTER (WHERE "user" LIKE '%[bot]') AS bot_closes,
    count(*) FILTER (WHERE "user" LIKE '%[bot]') / count(*) AS bot_share
FROM closed WHERE reponame IS NOT NULL
GROUP BY reponame
