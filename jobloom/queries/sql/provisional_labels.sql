WITH texts AS (SELECT ingest_seq, lower(concat(job_title, ' ', job_description)) AS text FROM {{tidy_sightings}})
SELECT ingest_seq,
       CASE WHEN contains(text, 'intern') THEN 'Internship'
            WHEN regexp_matches(text, 'part[- ]time') THEN 'Part-time'
            WHEN regexp_matches(text, 'contract|consultant|consultancy') THEN 'Contract'
            WHEN contains(text, 'freelance') THEN 'Freelance'
            ELSE 'Not specified' END AS employment_type,
       CASE WHEN contains(text, 'intern') THEN 'Internship'
            WHEN regexp_matches(text, 'fresh graduate|entry level|junior') THEN 'Entry level'
            WHEN regexp_matches(text, 'senior|manager|head of') THEN 'Senior level'
            ELSE 'Not specified' END AS experience_level
FROM texts
