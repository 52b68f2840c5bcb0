-- answer_chat_requests: DuckDB statement of the result, over the stored tables as views.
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
),
req AS (
    SELECT DISTINCT session_id, turn, intent, replace(repository, ' ', '') AS repository, fallback_text FROM chat_requests
),
ctx AS (
    SELECT session_id, turn, intent, repository AS repository_given,
        last_value(nullif(repository, '') IGNORE NULLS) OVER (
            PARTITION BY session_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repository,
        fallback_text
    FROM req
),
answers AS (
    SELECT x.session_id, x.turn, x.intent, x.repository,
        CASE WHEN x.intent = 'Open Issues' AND x.repository IS NOT NULL
                 THEN 'There are ' || CAST(coalesce(n.open_issues, 0) AS VARCHAR) || ' open issues in ' || x.repository
             WHEN x.intent = 'Most Issues Closed' AND t."user" IS NOT NULL
                 THEN 'User ' || t."user" || ' has closed ' || CAST(t.closed_count AS VARCHAR) || ' issues in ' || x.repository
             ELSE x.fallback_text END AS text,
        coalesce((x.intent = 'Open Issues' AND x.repository IS NOT NULL)
                 OR (x.intent = 'Most Issues Closed' AND t."user" IS NOT NULL), false) AS answered,
        t."user" AS top_user, t.closed_count AS top_count
    FROM ctx x
    LEFT JOIN count_open n ON n.reponame = x.repository
    LEFT JOIN top t ON t.reponame = x.repository
)
SELECT session_id, turn, intent, repository, text, answered FROM answers
