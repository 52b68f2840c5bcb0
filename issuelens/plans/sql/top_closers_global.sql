-- top_closers_global: DuckDB statement of the result, over the stored tables as views.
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
SELECT CAST(row_number() OVER (ORDER BY closed_count DESC, "user") AS BIGINT) AS rank, "user", closed_count, repos
FROM (
    SELECT "user", count(*) AS closed_count, count(DISTINCT reponame) AS repos
    FROM closed WHERE "user" IS NOT NULL GROUP BY "user"
)
ORDER BY closed_count DESC, "user"
LIMIT 10
