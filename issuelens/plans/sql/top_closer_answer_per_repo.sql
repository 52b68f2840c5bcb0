-- top_closer_answer_per_repo: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
closed AS (SELECT * FROM c WHERE eventtype = 'IssuesEvent' AND issuestate = 'closed'),
ucc AS (
    SELECT reponame, "user", count(*) AS closed_count
    FROM closed WHERE reponame IS NOT NULL GROUP BY reponame, "user"
),
top AS (
    SELECT reponame, "user", closed_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reponame ORDER BY closed_count DESC, ("user" IS NULL), "user") AS rn
        FROM ucc
    )
    WHERE rn = 1
)
SELECT reponame, 'User ' || "user" || ' has closed ' || CAST(closed_count AS VARCHAR) || ' issues in ' || reponame AS text
FROM top WHERE "user" IS NOT NULL
