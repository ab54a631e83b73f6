WITH jobs AS (FROM stored_jobs WHERE employment_type = 'Full-time'),
cells AS (
    SELECT *, unnest((SELECT list(skill_name) FROM stored_skills)) AS skill_name
    FROM (SELECT job_category, count(*) AS total_jobs, avg(salary_avg) AS average_salary_usd FROM jobs GROUP BY 1)
), links AS (
    SELECT DISTINCT job_id, job_category, skill_name AS skill
    FROM jobs JOIN stored_job_skills USING (job_id) JOIN stored_skills USING (skill_id)
)
SELECT cells.job_category, skill_name, total_jobs, average_salary_usd,
       count(job_id) AS total_job_skill_links, count(DISTINCT job_id) AS top_skill_job_count
FROM cells LEFT JOIN links ON skill = skill_name AND links.job_category IS NOT DISTINCT FROM cells.job_category
GROUP BY ALL
