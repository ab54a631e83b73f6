SELECT row_number() OVER (ORDER BY job_count DESC, company_name)::INTEGER AS company_rank, company_name, job_count,
       job_count / (SELECT count(*) FROM stored_jobs) AS market_share, average_salary_usd
FROM {{company_hiring_summary}}
WHERE company_name IS NOT NULL
QUALIFY company_rank <= 10
