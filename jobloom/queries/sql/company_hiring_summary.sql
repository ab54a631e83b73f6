SELECT company_name, count(*) AS job_count, count(DISTINCT location) AS unique_locations,
       count(DISTINCT job_category) AS unique_categories, avg(salary_avg) AS average_salary_usd
FROM stored_jobs GROUP BY ALL
