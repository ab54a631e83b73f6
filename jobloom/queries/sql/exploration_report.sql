WITH items AS (
    SELECT 'source' AS section, source_name AS item, count(*) AS job_count, NULL::DOUBLE AS average_salary_usd
    FROM stored_jobs GROUP BY 2
    UNION ALL SELECT 'category', job_category, count(*), NULL FROM stored_jobs GROUP BY 2
    UNION ALL SELECT 'location', location, count(*), NULL FROM stored_jobs GROUP BY 2
    UNION ALL SELECT 'skill', skill_name, count(DISTINCT job_id), NULL
    FROM stored_job_skills JOIN stored_skills USING (skill_id) GROUP BY 2
    UNION ALL SELECT 'category_salary', job_category, count(*), avg(salary_avg) FROM stored_jobs GROUP BY 2
)
SELECT section, item,
       row_number() OVER (
           PARTITION BY section
           ORDER BY if(section = 'category_salary', average_salary_usd, job_count) DESC NULLS LAST, item
       )::INTEGER AS item_rank,
       job_count, average_salary_usd
FROM items
WHERE item IS NOT NULL
QUALIFY item_rank <= CASE section WHEN 'category' THEN 12 WHEN 'location' THEN 10 WHEN 'skill' THEN 15 ELSE item_rank END
