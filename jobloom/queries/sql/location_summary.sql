SELECT location, count(*) AS job_count, count(DISTINCT company_name) AS company_count,
       avg(salary_avg) AS average_salary_usd
FROM stored_jobs GROUP BY ALL
