SELECT 'table' AS section, 'jobs' AS item, count(*) AS row_count FROM stored_jobs
UNION ALL SELECT 'table', 'skills', count(*) FROM stored_skills
UNION ALL SELECT 'table', 'job_skills', count(*) FROM stored_job_skills
UNION ALL SELECT 'source', source_name, count(*) FROM stored_jobs GROUP BY source_name
UNION ALL SELECT 'category', job_category, count(*) FROM stored_jobs GROUP BY job_category
