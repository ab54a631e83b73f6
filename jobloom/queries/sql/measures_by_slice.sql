WITH jobs AS (
    SELECT *, (SELECT count(DISTINCT skill_id) FROM stored_job_skills WHERE job_id = stored_jobs.job_id) AS links
    FROM stored_jobs
), slices AS (
    SELECT grouping(job_category, location) AS others, grouping(experience_level) AS all_levels,
           concat_ws(',', if(grouping(job_category) = 0, 'job_category', NULL), if(grouping(location) = 0, 'location', NULL),
                     if(grouping(experience_level) = 0, 'experience_level', NULL)) AS slice_by,
           job_category, location, experience_level,
           count(*) AS total_jobs, count(DISTINCT company_name) AS total_companies,
           count(DISTINCT location) AS total_locations, count(DISTINCT source_name) AS total_sources,
           avg(salary_avg) AS average_salary_usd, count(salary_avg) AS jobs_with_salary,
           jobs_with_salary / total_jobs AS salary_coverage, total_jobs / nullif(total_companies, 0) AS jobs_per_company,
           count(*) FILTER (experience_level = 'Entry level') AS entry_level_jobs,
           count(*) FILTER (experience_level = 'Senior level') AS senior_level_jobs,
           sum(links)::BIGINT AS total_job_skill_links, count(*) FILTER (links > 0) AS top_skill_job_count
    FROM jobs GROUP BY CUBE (job_category, location, experience_level) HAVING count(*) > 0
)
SELECT own.* EXCLUDE (others, all_levels)
             REPLACE (coalesce(nullif(own.slice_by, ''), 'all') AS slice_by,
                      wider.entry_level_jobs AS entry_level_jobs, wider.senior_level_jobs AS senior_level_jobs)
FROM slices own JOIN slices wider
    ON wider.all_levels = 1 AND wider.others = own.others
    AND wider.job_category IS NOT DISTINCT FROM own.job_category AND wider.location IS NOT DISTINCT FROM own.location
