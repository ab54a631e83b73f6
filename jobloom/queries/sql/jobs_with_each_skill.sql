-- One row for each pair whose job and skill exist.
SELECT stored_jobs.*, skill_id, skill_name AS skill
FROM (SELECT DISTINCT * FROM stored_job_skills) JOIN stored_jobs USING (job_id) JOIN stored_skills USING (skill_id)
