SELECT row_number() OVER (ORDER BY avg(salary_avg) DESC, skill)::INTEGER AS skill_rank, skill,
       count(*) AS job_count, count(salary_avg) AS salaried_jobs, avg(salary_avg) AS average_salary_usd,
       avg(salary_avg) / (SELECT nullif(avg(salary_avg), 0) FROM stored_jobs) AS market_ratio
FROM {{jobs_with_each_skill}}
GROUP BY skill
HAVING salaried_jobs >= 10
