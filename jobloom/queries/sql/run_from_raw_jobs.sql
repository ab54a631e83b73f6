WITH stored_jobs AS {{clean_postings}}
FROM {{category_summary}}
