-- issue_events_deduplicated: DuckDB statement of the result, over the stored tables as views.
SELECT DISTINCT * FROM issue_log WHERE repoid IS NOT NULL
