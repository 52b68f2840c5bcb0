-- issue_history: DuckDB statement of the result, over the stored tables as views.
WITH c AS (
    SELECT repoid, nullif(created_at, 'null') AS created_at, nullif(eventtime, 'null') AS eventtime,
        {'reponame': nullif(reponame, 'null'), 'title': nullif(title, 'null'), 'issuebody': nullif(issuebody, 'null'),
         'issuestate': nullif(issuestate, 'null'), 'closed_at': nullif(closed_at, 'null')} AS shown
    FROM (
        SELECT *, row_number() OVER (PARTITION BY repoid, eventtime ORDER BY seq DESC) AS rn
        FROM issue_log WHERE repoid IS NOT NULL AND eventtime IS NOT NULL
    )
    WHERE rn = 1
),
changes AS (
    SELECT *, lag(shown) OVER (PARTITION BY repoid, created_at ORDER BY eventtime) AS before
    FROM c WHERE created_at IS NOT NULL AND eventtime IS NOT NULL
)
SELECT repoid, created_at, eventtime AS valid_from,
    lead(eventtime) OVER (PARTITION BY repoid, created_at ORDER BY eventtime) AS valid_to,
    shown.reponame, shown.title, shown.issuebody, shown.issuestate, shown.closed_at
FROM changes WHERE before IS NULL OR shown IS DISTINCT FROM before
