WITH lists AS (SELECT job_id, string_agg(skill, '; ' ORDER BY skill_id) AS skills FROM {{jobs_with_each_skill}} GROUP BY 1)
SELECT nullif(COLUMNS(['job_id', 'source_name', 'job_title', 'job_category', 'company_name', 'location', 'salary']), ''),
       COLUMNS(['salary_min', 'salary_max', 'salary_avg'])::DOUBLE,
       nullif(COLUMNS(['salary_currency', 'employment_type', 'experience_level', 'job_description', 'skills']), ''),
       date_posted, nullif(source_url, '') AS source_url, date_trunc('second', scraped_at) AS scraped_at
FROM (FROM stored_jobs LEFT JOIN lists USING (job_id))
