SELECT skill_id, skill AS skill_name,
       (SELECT count(DISTINCT job_id) FROM stored_job_skills WHERE skill_id = links.skill_id) AS job_count,
       avg(salary_min) AS salary_min_avg, avg(salary_max) AS salary_max_avg, avg(salary_avg) AS salary_avg
FROM {{jobs_with_each_skill}} links GROUP BY 1, 2
