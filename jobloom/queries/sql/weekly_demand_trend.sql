WITH weeks AS (
    SELECT job_category, date_trunc('week', date_posted)::DATE AS week_start, count(*) AS job_count,
           avg(salary_avg) AS average_salary_usd
    FROM stored_jobs WHERE date_posted IS NOT NULL GROUP BY 1, 2
)
SELECT own.job_category, own.week_start, own.job_count, own.average_salary_usd,
       (own.job_count - coalesce(sum(recent.job_count) FILTER (recent.week_start = own.week_start - 7), 0))::BIGINT
           AS weekly_change,
       sum(recent.job_count) / 4 AS four_week_average
FROM weeks own JOIN weeks recent
    ON recent.job_category IS NOT DISTINCT FROM own.job_category AND own.week_start - recent.week_start BETWEEN 0 AND 21
GROUP BY 1, 2, 3, 4
