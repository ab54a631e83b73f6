WITH merged AS {{upsert_jobs}}
FROM (WITH stored_jobs AS (FROM merged) FROM {{category_summary}})
