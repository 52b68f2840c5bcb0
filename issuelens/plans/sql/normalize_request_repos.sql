-- normalize_request_repos: DuckDB statement of the result, over the stored tables as views.
SELECT session_id, turn, intent, replace(repository, ' ', '') AS repository, fallback_text FROM chat_requests
