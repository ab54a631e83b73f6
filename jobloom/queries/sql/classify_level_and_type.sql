WITH texts AS (
    SELECT *, lower(job_description) AS description, lower(concat(trim(job_title, ' -|'), ' ', job_description)) AS text
    FROM {{tidy_sightings}}
)
SELECT ingest_seq,
       CASE WHEN experience_level <> 'Not specified' THEN experience_level
            WHEN contains(text, 'intern') THEN 'Internship'
            WHEN regexp_matches(text, 'junior|entry level|fresh graduate|assistant') THEN 'Entry level'
            WHEN regexp_matches(text, 'senior|lead|manager|head of|supervisor') THEN 'Senior level'
            ELSE 'Mid level' END AS experience_level,
       CASE WHEN employment_type <> 'Not specified' THEN employment_type
            WHEN contains(description, 'intern') THEN 'Internship'
            WHEN regexp_matches(description, 'contract|consultant|consultancy') THEN 'Contract'
            WHEN regexp_matches(description, 'part[- ]time') THEN 'Part-time'
            WHEN contains(description, 'freelance') THEN 'Freelance'
            ELSE 'Full-time' END AS employment_type
FROM texts
