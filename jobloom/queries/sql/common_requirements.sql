WITH skills AS (
    SELECT skill, sum(job_count)::BIGINT AS job_count, count(job_category) FILTER (category_share >= 0.1) AS category_count
    FROM {{skills_by_category}} GROUP BY skill
)
SELECT skill, job_count, job_count / (SELECT count(*) FROM stored_jobs) AS market_share, category_count,
       category_count > 0 AND category_count >= (SELECT count(DISTINCT job_category) / 2 FROM stored_jobs) AS is_common
FROM skills
