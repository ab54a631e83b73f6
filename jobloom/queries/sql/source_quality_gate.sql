SELECT raw_jobs.run_date, raw_jobs.source_name,
       count(*) AS row_count,
       count(*) FILTER (tidied.salary IS NOT NULL
                        OR (tidied.company_name IS NOT NULL AND raw_jobs.company_name <> 'Not specified')) AS informative_count,
       count(*) FILTER (NOT regexp_matches(coalesce(tidied.source_url, ''),
                                           'c-jobs-|(/default\.aspx|/a/job|/a/jobwanted|/a/adviser)$')) AS detail_count,
       row_count >= 5 AND informative_count >= 0.35 * row_count AND detail_count >= 0.5 * row_count AS passed
FROM raw_jobs
JOIN {{tidy_sightings}} tidied USING (ingest_seq)
GROUP BY 1, 2
