SELECT row_number() OVER (ORDER BY job_count DESC, average_salary_usd DESC NULLS LAST, location)::INTEGER AS location_rank,
       location, job_count, job_count / (SELECT count(*) FROM stored_jobs) AS market_share, average_salary_usd
FROM {{location_summary}}
WHERE location IS NOT NULL
