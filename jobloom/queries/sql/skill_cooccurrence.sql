WITH links AS (SELECT *, count(*) OVER (PARTITION BY skill) AS own_jobs FROM {{jobs_with_each_skill}})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS job_count,
       count(*) * (SELECT count(*) FROM stored_jobs) / (a.own_jobs * b.own_jobs) AS lift,
       avg(a.salary_avg) AS average_salary_usd
FROM links a JOIN links b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.own_jobs, b.own_jobs
