-- first_comment_latency_per_repo: DuckDB statement of the result, over the stored tables as views.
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
),
latest AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, created_at ORDER BY eventtime DESC, seq DESC) AS rn
        FROM cr
        WHERE repoid IS NOT NULL AND created_at IS NOT NULL
    )
    WHERE rn = 1
),
fc AS (
    SELECT l.reponame, i.first - (CASE WHEN regexp_matches(i.created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(i.created_at, '%Y-%m-%dT%H:%M:%SZ')) END) AS duration
    FROM (
        SELECT repoid, created_at, min(CASE WHEN eventtype = 'IssueCommentEvent' THEN (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END) END) AS first
        FROM cr WHERE repoid IS NOT NULL AND created_at IS NOT NULL
        GROUP BY repoid, created_at
    ) i
    JOIN latest l ON l.repoid = i.repoid AND l.created_at = i.created_at
    WHERE l.reponame IS NOT NULL AND i.first - (CASE WHEN regexp_matches(i.created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(i.created_at, '%Y-%m-%dT%H:%M:%SZ')) END) IS NOT NULL
)
SELECT reponame, count(*) AS commented_issues, avg(duration) / 3600.0 AS mean_hours,
    CAST(max(CASE WHEN rk = CAST(ceil(n / 2.0) AS BIGINT) THEN duration END) AS BIGINT) AS median_seconds,
    CAST(max(duration) AS BIGINT) AS max_seconds
FROM (
    SELECT reponame, duration,
        row_number() OVER (PARTITION BY reponame ORDER BY duration) AS rk,
        count(*) OVER (PARTITION BY reponame) AS n
    FROM fc
)
GROUP BY reponame
