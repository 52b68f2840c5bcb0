-- decode_wire_lines: DuckDB statement of the result, over the stored tables as views.
WITH w AS (
    SELECT "offset", decode(value) AS value, '[' || decode(value) || ']' AS j FROM issue_messages
),
wv AS (
    SELECT "offset", value, j,
        coalesce(json_type(j) = 'ARRAY' AND json_array_length(j) = 12
            AND list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), false) AS ok
    FROM (SELECT "offset", value, CASE WHEN json_valid(j) THEN j END AS j FROM w)
),
wd AS (
    SELECT "offset", value, ok,
        CASE WHEN ok THEN json_extract_string(j, '$[0]') END AS repoid_text,
        CASE WHEN ok THEN json_extract_string(j, '$[1]') END AS reponame,
        CASE WHEN ok THEN json_extract_string(j, '$[2]') END AS eventtype,
        CASE WHEN ok THEN json_extract_string(j, '$[3]') END AS action,
        CASE WHEN ok THEN json_extract_string(j, '$[4]') END AS "user",
        CASE WHEN ok THEN json_extract_string(j, '$[5]') END AS title,
        CASE WHEN ok THEN json_extract_string(j, '$[6]') END AS issuebody,
        CASE WHEN ok THEN json_extract_string(j, '$[7]') END AS issuestate,
        CASE WHEN ok THEN json_extract_string(j, '$[8]') END AS commentbody,
        CASE WHEN ok THEN json_extract_string(j, '$[9]') END AS created_at,
        CASE WHEN ok THEN json_extract_string(j, '$[10]') END AS closed_at,
        CASE WHEN ok THEN json_extract_string(j, '$[11]') END AS eventtime
    FROM wv
),
wr AS (
    SELECT *,
        CASE WHEN regexp_matches(repoid_text, '^[0-9]+$') THEN TRY_CAST(repoid_text AS BIGINT) END AS repoid
    FROM wd
),
wire AS (
    SELECT *,
        CASE WHEN NOT ok THEN 'bad_line' WHEN repoid IS NULL THEN 'bad_repo_id' WHEN eventtime IS NULL THEN 'no_eventtime' END AS reason
    FROM wr
)
SELECT "offset", repoid, repoid_text, reponame, eventtype, action, "user", title, issuebody, issuestate,
    commentbody, created_at, closed_at, eventtime, reason
FROM wire
