WITH categories AS (
    SELECT job_category, count(*) AS job_count, count(*) FILTER (experience_level = 'Entry level') AS entry_level_jobs,
           entry_level_jobs / job_count AS entry_share,
           avg(salary_avg) FILTER (experience_level = 'Entry level') AS entry_salary_usd
    FROM stored_jobs WHERE job_category IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY entry_level_jobs DESC, entry_share DESC, job_category)::INTEGER AS category_rank, *
FROM categories
