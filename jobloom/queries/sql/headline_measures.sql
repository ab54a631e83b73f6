SELECT count(*) AS total_jobs, count(DISTINCT company_name) AS total_companies,
       count(DISTINCT location) AS total_locations, count(DISTINCT source_name) AS total_sources,
       avg(salary_avg) AS average_salary_usd, count(salary_avg) AS jobs_with_salary,
       jobs_with_salary / nullif(total_jobs, 0) AS salary_coverage,
       total_jobs / nullif(total_companies, 0) AS jobs_per_company,
       count(*) FILTER (experience_level = 'Entry level') AS entry_level_jobs,
       count(*) FILTER (experience_level = 'Senior level') AS senior_level_jobs,
       (SELECT count(DISTINCT (job_id, skill_id)) FROM stored_job_skills) AS total_job_skill_links,
       (SELECT count(DISTINCT job_id) FROM stored_job_skills) AS top_skill_job_count
FROM stored_jobs
