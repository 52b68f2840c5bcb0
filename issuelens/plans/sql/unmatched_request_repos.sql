-- unmatched_request_repos: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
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
)
SELECT repository, count(*) AS requests
FROM ctx
WHERE intent IN ('Open Issues', 'Most Issues Closed') AND repository IS NOT NULL
  AND repository NOT IN (SELECT reponame FROM c WHERE reponame IS NOT NULL)
GROUP BY repository
