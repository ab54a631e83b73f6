SELECT job_id, dense_rank() OVER (ORDER BY skill_name) AS skill_id, skill_name AS skill
FROM (SELECT DISTINCT * FROM stored_job_skills) JOIN stored_skills USING (skill_id)
