WITH members AS (
    SELECT 'job_title' AS summary_type, job_title AS category, * FROM stored_jobs
    UNION ALL SELECT 'job_category', job_category, * FROM stored_jobs
    UNION ALL SELECT 'location', location, * FROM stored_jobs
    UNION ALL SELECT 'skill', skill, * EXCLUDE (skill_id, skill) FROM {{jobs_with_each_skill}}
)
SELECT summary_type, category, count(DISTINCT job_id) AS job_count,
       avg(salary_min) AS salary_min_avg, avg(salary_max) AS salary_max_avg, avg(salary_avg) AS salary_avg
FROM members GROUP BY 1, 2
