-- weekly_issue_flow: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
ev AS (
    SELECT reponame, CAST(date_trunc('week', CAST(to_timestamp((CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END)) AS DATE)) AS DATE) AS week,
        count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'opened') AS opened,
        count(*) FILTER (WHERE eventtype = 'IssuesEvent' AND action = 'closed') AS closed
    FROM c
    WHERE (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END) IS NOT NULL AND reponame IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(ev.reponame, wo.reponame) AS reponame, coalesce(ev.week, wo.week) AS week,
    coalesce(ev.opened, 0) AS opened, coalesce(ev.closed, 0) AS closed, wo.open_issues
FROM ev
FULL OUTER JOIN (
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
wk AS (
    SELECT *, CAST(date_trunc('week', CAST(to_timestamp((CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END)) AS DATE)) AS DATE) AS week
    FROM c
    WHERE repoid IS NOT NULL AND created_at IS NOT NULL AND (CASE WHEN regexp_matches(eventtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN epoch(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ')) END) IS NOT NULL
),
iw AS (
    SELECT repoid, created_at, week, reponame AS name, issuestate AS state
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, created_at, week ORDER BY eventtime DESC, seq DESC) AS rn
        FROM wk
    )
    WHERE rn = 1
),
iwp AS (
    SELECT *, lag(name) OVER (PARTITION BY repoid, created_at ORDER BY week) AS prev_name,
        lag(week) OVER (PARTITION BY repoid, created_at ORDER BY week) AS prev_week
    FROM iw
),
r AS (
    SELECT name AS reponame, week FROM iwp WHERE name IS NOT NULL
    UNION
    SELECT prev_name AS reponame, week FROM iwp WHERE prev_week IS NOT NULL AND prev_name IS NOT NULL
),
as_of AS (
    SELECT r.reponame, r.week, iw.name, iw.state,
        row_number() OVER (PARTITION BY r.reponame, r.week, iw.repoid, iw.created_at ORDER BY iw.week DESC) AS k
    FROM r JOIN iw ON iw.week <= r.week
)
SELECT reponame, week, count(*) FILTER (WHERE k = 1 AND name = reponame AND state = 'open') AS open_issues
FROM as_of
GROUP BY reponame, week
) wo ON wo.reponame = ev.reponame AND wo.week = ev.week
