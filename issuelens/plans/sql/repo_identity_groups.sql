-- repo_identity_groups: DuckDB statement of the result, over the stored tables as views.
WITH RECURSIVE c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
e AS (SELECT DISTINCT repoid, reponame FROM c WHERE repoid IS NOT NULL AND reponame IS NOT NULL),
ii AS (SELECT DISTINCT a.repoid AS src, b.repoid AS dst FROM e a JOIN e b ON a.reponame = b.reponame),
reach(src, dst) AS (SELECT src, dst FROM ii UNION SELECT r.src, ii.dst FROM reach r JOIN ii ON r.dst = ii.src)
SELECT r.src AS repoid, min(r.dst) AS group_id, count(DISTINCT r.dst) AS ids,
    (SELECT count(DISTINCT e.reponame) FROM reach r2 JOIN e ON e.repoid = r2.dst WHERE r2.src = r.src) AS names
FROM reach r
GROUP BY r.src
