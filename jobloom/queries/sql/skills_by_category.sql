SELECT job_category, skill, job_count,
       job_count / (SELECT count(*) FROM stored_jobs WHERE job_category IS NOT DISTINCT FROM counts.job_category)
           AS category_share,
       row_number() OVER (PARTITION BY job_category ORDER BY job_count DESC, skill)::INTEGER AS skill_rank
FROM (SELECT job_category, skill, count(DISTINCT job_id) AS job_count FROM {{jobs_with_each_skill}} GROUP BY 1, 2) counts
