SELECT row_number() OVER (ORDER BY source_name NULLS LAST, job_category NULLS LAST, location NULLS LAST, job_title, job_id)
           AS row_position,
       job_id, source_name, job_category, location, job_title, company_name, salary_avg
FROM stored_jobs
