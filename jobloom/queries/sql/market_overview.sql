SELECT count(*) AS total_jobs, count(DISTINCT source_name) AS total_sources,
       count(DISTINCT company_name) AS total_companies, count(DISTINCT location) AS total_locations,
       count(DISTINCT job_category) AS total_categories, avg(salary_avg) AS average_salary_usd
FROM stored_jobs
