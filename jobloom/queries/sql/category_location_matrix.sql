WITH categories AS (SELECT job_category, count(*) AS category_total FROM stored_jobs GROUP BY 1),
locations AS (SELECT location, count(*) AS location_total FROM stored_jobs GROUP BY 1),
cells AS (SELECT *, unnest((SELECT list(locations) FROM locations), recursive := true) FROM categories)
SELECT cells.job_category, cells.location, count(job_id) AS job_count, category_total, location_total
FROM cells LEFT JOIN stored_jobs jobs
    ON jobs.job_category IS NOT DISTINCT FROM cells.job_category AND jobs.location IS NOT DISTINCT FROM cells.location
GROUP BY ALL
