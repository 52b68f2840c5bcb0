-- count_open_issues_per_repo: DuckDB statement of the result, over the stored tables as views.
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
),
count_open AS (
    SELECT n.reponame, coalesce(o.k, 0) AS open_issues
    FROM (SELECT DISTINCT reponame FROM c WHERE reponame IS NOT NULL) n
    LEFT JOIN (SELECT reponame, count(*) AS k FROM open_issues GROUP BY reponame) o ON o.reponame = n.reponame
)
SELECT * FROM count_open
