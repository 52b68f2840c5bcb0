-- repo_name_history: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, reponame, eventtype, action, "user", title, issuebody, issuestate, commentbody, created_at, closed_at, eventtime, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log
        WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
)
SELECT repoid, reponame, count(*) AS events, min(eventtime) AS first_event, max(eventtime) AS last_event,
    CAST(count(*) OVER (PARTITION BY repoid) AS BIGINT) AS names_for_id
FROM c WHERE repoid IS NOT NULL AND reponame IS NOT NULL
GROUP BY repoid, reponame
