-- carry_repo_context: DuckDB statement of the result, over the stored tables as views.
WITH req AS (
    SELECT DISTINCT session_id, turn, intent, replace(repository, ' ', '') AS repository, fallback_text FROM chat_requests
),
ctx AS (
    SELECT session_id, turn, intent, repository AS repository_given,
        last_value(nullif(repository, '') IGNORE NULLS) OVER (
            PARTITION BY session_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repository,
        fallback_text
    FROM req
)
SELECT session_id, turn, intent, repository_given, repository FROM ctx
