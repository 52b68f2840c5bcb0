-- count_contributors_per_repo: DuckDB statement of the result, over the stored tables as views.
WITH e AS (
    SELECT CASE WHEN regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repoid,
        json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.payload.action') AS action,
        json_extract_string(j, '$.actor.login') AS login, json_extract_string(j, '$.repo.name') AS name,
        json_extract_string(j, '$.created_at') AS time
    FROM (SELECT CASE WHEN json_valid(line) THEN line END AS j FROM archive_lines)
    WHERE coalesce(json_type(j) = 'OBJECT', false)
),
names AS (
    SELECT repoid, name, row_number() OVER (PARTITION BY repoid ORDER BY time DESC, name) AS rn
    FROM e WHERE name IS NOT NULL AND time IS NOT NULL
)
SELECT e.repoid, any_value(n.name) AS reponame,
    count(DISTINCT login) FILTER (WHERE type = 'PushEvent' OR (type = 'PullRequestEvent' AND action = 'opened')) AS contributors
FROM e LEFT JOIN names n ON n.repoid = e.repoid AND n.rn = 1
WHERE e.repoid IS NOT NULL
GROUP BY e.repoid
