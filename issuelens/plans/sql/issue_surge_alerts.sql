-- issue_surge_alerts: DuckDB statement of the result, over the stored tables as views.
WITH d AS (
    SELECT DISTINCT decode(value) AS v FROM issue_messages
),
f AS (
    SELECT json_extract_string(j, '$[0]') AS id, json_extract_string(j, '$[1]') AS name, json_extract_string(j, '$[11]') AS time
    FROM (SELECT CASE WHEN json_valid('[' || v || ']') THEN '[' || v || ']' END AS j FROM d)
    WHERE json_array_length(j) = 12
),
e AS (
    SELECT TRY_CAST(id AS BIGINT) AS repoid, name, time, date_trunc('hour', TRY_CAST(time AS TIMESTAMP)) AS hour
    FROM f WHERE regexp_full_match(id, '[0-9]+') AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
),
h AS (
    SELECT repoid, hour, count(*) AS events FROM e WHERE repoid IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
),
n AS (
    SELECT repoid, hour, name, row_number() OVER (PARTITION BY repoid, hour ORDER BY time DESC, name) AS rn
    FROM e WHERE name IS NOT NULL
),
b AS (
    SELECT *, coalesce(sum(events) OVER (PARTITION BY repoid ORDER BY hour
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS before
    FROM h
)
SELECT b.repoid, strftime(b.hour, '%Y-%m-%dT%H:00:00Z') AS hour, n.name AS reponame, events, before
FROM b LEFT JOIN n ON n.repoid = b.repoid AND n.hour = b.hour AND n.rn = 1
WHERE events >= 3 AND 24 * events > 3 * before
