WITH daily AS (
    SELECT job_id, run_date, {job_title: job_title, company_name: company_name, location: location,
                              salary_min: salary_min, salary_max: salary_max} AS own
    FROM {{keyed_sightings}} JOIN {{parse_salary_range}} USING (ingest_seq)
    QUALIFY row_number() OVER (PARTITION BY job_id, run_date ORDER BY ingest_seq) = 1
), compared AS (
    SELECT *, lag(own) OVER (PARTITION BY job_id ORDER BY run_date) AS earlier FROM daily
), numbered AS (
    SELECT *, count(*) FILTER (own IS DISTINCT FROM earlier) OVER (PARTITION BY job_id ORDER BY run_date) AS version_no
    FROM compared
), versions AS (
    SELECT job_id, version_no, own, min(run_date) AS valid_from, max(run_date) AS last_seen,
           first(earlier ORDER BY run_date) AS earlier
    FROM numbered GROUP BY ALL
)
SELECT job_id, version_no::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to, last_seen, own.*,
       list_filter([if(own.company_name IS DISTINCT FROM earlier.company_name, 'company_name', NULL),
                    if(own.job_title IS DISTINCT FROM earlier.job_title, 'job_title', NULL),
                    if(own.location IS DISTINCT FROM earlier.location, 'location', NULL),
                    if(own.salary_max IS DISTINCT FROM earlier.salary_max, 'salary_max', NULL),
                    if(own.salary_min IS DISTINCT FROM earlier.salary_min, 'salary_min', NULL)],
                   lambda name: name IS NOT NULL AND version_no > 1) AS changed_columns
FROM versions
