SELECT ingest_seq,
       coalesce(source_name, 'Unknown') AS source_name,
       nullif(trim(regexp_replace(coalesce(company_name, 'Not specified'), '(?i)^(company|employer) *: *', ''), ' -|'), '')
           AS company_name,
       salary,
       coalesce(job_description, 'No description available') AS job_description,
       skills,
       source_url
FROM {{tidy_sightings}}
