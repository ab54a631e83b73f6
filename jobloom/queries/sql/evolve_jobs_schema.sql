FROM stored_jobs
UNION ALL BY NAME
FROM legacy_jobs WHERE job_id NOT IN (SELECT job_id FROM stored_jobs)
