SELECT company_name, job_category, count(*) AS job_count,
       count(*) / sum(count(*)) OVER (PARTITION BY company_name) AS company_share
FROM stored_jobs GROUP BY 1, 2
